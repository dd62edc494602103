-- uses: training_segments, clean_transactions
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, line_id DESC))::INTEGER AS recency_rank,
       line_id, invoice_id, transaction_date, stock_code, description, quantity, unit_price, revenue,
       c.country, cohort_month, frequency, total_revenue, clv_expected_90d, p_alive, inactivity_prob_90d, action_segment
FROM training_segments AS c JOIN clean_transactions USING (customer_id)
QUALIFY recency_rank <= 30
