-- uses: customer_features
SELECT customer_id, least(customer_tenure_days, round(days_since_last_purchase + 1, 2)) AS duration_days,
       days_since_last_purchase >= 90 AS event_observed
FROM customer_features
