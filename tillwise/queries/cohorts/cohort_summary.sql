-- uses: clean_transactions
WITH cells AS (
    SELECT strftime(acquired, '%Y-%m') AS cohort_month,
           date_diff('month', acquired, transaction_date)::INTEGER AS cohort_period,
           count(DISTINCT customer_id) AS active_customers, count(DISTINCT invoice_id) AS total_orders,
           sum((revenue * 10000)::BIGINT) AS units
    FROM (SELECT *, min(transaction_date) OVER (PARTITION BY customer_id) AS acquired FROM clean_transactions)
    GROUP BY ALL
), running AS (
    SELECT *, first(active_customers) OVER so_far AS cohort_size, sum(units) OVER so_far AS units_so_far
    FROM cells WINDOW so_far AS (PARTITION BY cohort_month ORDER BY cohort_period)
)
SELECT cohort_month, cohort_period, active_customers, total_orders, units / 10000 AS total_revenue, cohort_size,
       round_even(10000 * active_customers / cohort_size, 0) / 10000 AS retention_rate,
       round_even(units / (100 * cohort_size), 0) / 100 AS revenue_per_customer,
       units_so_far / 10000 AS cumulative_revenue,
       round_even(units_so_far / (100 * cohort_size), 0) / 100 AS cumulative_clv
FROM running
