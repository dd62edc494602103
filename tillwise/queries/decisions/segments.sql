-- The action segment of scored customers that carry their cut-offs.
-- uses: {input}
SELECT *,
       CASE WHEN customer_tenure_days <= 60 AND frequency <= 1 THEN 'New Customer'
            WHEN is_high AND risk < high_risk AND p_alive >= 0.5 THEN 'Champions / High Value Active'
            WHEN is_high THEN 'High Value At Risk'
            WHEN NOT is_low AND frequency >= 2 AND risk < medium_risk THEN 'Growing Customer'
            WHEN NOT is_low AND frequency >= 1 AND risk < high_risk THEN 'Loyal Mid Value'
            WHEN total_revenue >= median_revenue AND days_since_last_purchase <= 300
                 AND (risk >= high_risk OR p_alive < 0.35) THEN 'Reactivation Candidate'
            WHEN is_low AND risk < high_risk THEN 'Low Value Active'
            ELSE 'Dormant' END AS action_segment
FROM (SELECT *, clv_expected_90d >= high_clv AS is_high, clv_expected_90d < low_clv AS is_low FROM {input})
