-- uses: customer_features
SELECT customer_id,
       (sum(total_revenue::DECIMAL(18, 2)) OVER ())::DOUBLE
           / greatest(sum(customer_tenure_days::DECIMAL(18, 2)) OVER (), 1)::DOUBLE AS population_daily_rate,
       round(90 * (total_revenue + 30 * population_daily_rate) / (customer_tenure_days + 30), 2) AS predicted_revenue_90d
FROM customer_features
