-- uses: segments_of_monitored_customers
SELECT customer_id, frequency, customer_tenure_days, total_revenue, average_order_value,
       p_alive, clv_expected_90d, inactivity_prob_90d, action_segment
FROM segments_of_monitored_customers
