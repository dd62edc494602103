-- uses: customer_features
SELECT DISTINCT request_id, customer_id,
       CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'no_customer'
            WHEN frequency NOT BETWEEN 0 AND 500
              OR recency_days NOT BETWEEN 0 AND 5000
              OR days_since_last_purchase NOT BETWEEN 0 AND 5000
              OR customer_tenure_days NOT BETWEEN 1 AND 5000
              OR monetary_value NOT BETWEEN 0.01 AND 50000
              OR average_order_value NOT BETWEEN 0.01 AND 50000
              OR total_revenue NOT BETWEEN 0.01 AND 1000000
              OR isnan(greatest(recency_days, days_since_last_purchase, customer_tenure_days,
                                monetary_value, average_order_value, total_revenue)) THEN 'out_of_range'
            WHEN customer_id IN (SELECT customer_id FROM customer_features) THEN 'update'
            WHEN frequency + recency_days + days_since_last_purchase + customer_tenure_days
                 + monetary_value + average_order_value + total_revenue IS NOT NULL THEN 'insert'
            ELSE 'unknown_customer' END AS status
FROM score_requests
