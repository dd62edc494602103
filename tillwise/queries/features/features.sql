-- Customer features from lines that carry their cutoff as `as_of`.
-- Money is summed in ten-thousandths of a pound, and a hundredth of a day is 864e6 microseconds.
-- uses: {input}
WITH placed AS (
    SELECT as_of, customer_id, invoice_id, min(transaction_date) AS placed_at,
           sum((revenue * 10000)::BIGINT) AS units, arg_min(country, line_id) AS country,
           placed_at::DATE > min(placed_at::DATE) OVER (PARTITION BY as_of, customer_id) AS is_repeat
    FROM {input} GROUP BY as_of, customer_id, invoice_id
), breadth AS (
    SELECT as_of, customer_id, count(DISTINCT stock_code) AS unique_products,
           count(DISTINCT invoice_month) AS active_months
    FROM {input} GROUP BY ALL
), summary AS (
    SELECT as_of, customer_id, min(placed_at) AS first_purchase_date, max(placed_at) AS last_purchase_date,
           greatest(round_even(epoch_us(as_of - first_purchase_date) / 864e6, 0) / 100, 1) AS customer_tenure_days,
           round_even(epoch_us(last_purchase_date - first_purchase_date) / 864e6, 0) / 100 AS recency_days,
           round_even(epoch_us(as_of - last_purchase_date) / 864e6, 0) / 100 AS days_since_last_purchase,
           count(DISTINCT placed_at::DATE) - 1 AS frequency,
           count(*) AS total_orders,
           coalesce(round_even(sum(units) FILTER (is_repeat) / (100 * count(*) FILTER (is_repeat)), 0) / 100, 0)
               AS monetary_value,
           round_even(sum(units) / 100, 0) / 100 AS total_revenue,
           round_even(sum(units) / (100 * count(*)), 0) / 100 AS average_order_value,
           strftime(first_purchase_date, '%Y-%m') AS cohort_month,
           last(country ORDER BY placed_at, invoice_id) AS country
    FROM placed GROUP BY as_of, customer_id
)
SELECT *, round_even(3000000 * total_orders / round(100 * customer_tenure_days), 0) / 1000 AS purchase_frequency
FROM summary JOIN breadth USING (as_of, customer_id)
