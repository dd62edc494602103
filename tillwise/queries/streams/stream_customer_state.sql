-- uses: features_of_streamed_lines
SELECT customer_id, first_purchase_date, last_purchase_date, recency_days, frequency, total_orders,
       monetary_value, total_revenue, average_order_value
FROM features_of_streamed_lines
