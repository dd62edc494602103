-- The accepted requests, with missing values taken from the customer and tenure raised to fit.
-- uses: request_validation
SELECT * REPLACE (greatest(customer_tenure_days, recency_days, days_since_last_purchase + 1) AS customer_tenure_days)
FROM (
    SELECT DISTINCT request_id, submitted_at, r.customer_id, status,
           coalesce(r.frequency, c.frequency) AS frequency,
           coalesce(r.recency_days, c.recency_days) AS recency_days,
           coalesce(r.customer_tenure_days, c.customer_tenure_days) AS customer_tenure_days,
           coalesce(r.days_since_last_purchase, c.days_since_last_purchase) AS days_since_last_purchase,
           coalesce(r.monetary_value, greatest(c.monetary_value, 0.01)) AS monetary_value,
           coalesce(r.average_order_value, greatest(c.average_order_value, 0.01)) AS average_order_value,
           coalesce(r.total_revenue, greatest(c.total_revenue, 0.01)) AS total_revenue
    FROM score_requests AS r
    JOIN request_validation USING (request_id)
    LEFT JOIN customer_features AS c ON c.customer_id = r.customer_id
    WHERE status IN ('update', 'insert')
)
