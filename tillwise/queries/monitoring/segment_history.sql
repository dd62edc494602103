-- uses: segments_of_reviewed_customers
SELECT as_of::DATE AS as_of_date, customer_id, clv_expected_90d, inactivity_prob_90d, action_segment,
       lag(action_segment) OVER (PARTITION BY customer_id ORDER BY as_of) AS previous_segment
FROM segments_of_reviewed_customers
