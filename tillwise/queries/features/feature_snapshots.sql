-- uses: features_of_monthly_lines
SELECT as_of::DATE AS snapshot_date, customer_id, customer_tenure_days, recency_days, days_since_last_purchase,
       frequency, total_orders, monetary_value, total_revenue, average_order_value, unique_products
FROM features_of_monthly_lines
