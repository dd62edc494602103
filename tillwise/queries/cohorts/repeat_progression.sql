-- uses: clean_transactions
WITH customers AS (
    SELECT strftime(acquired, '%Y-%m') AS cohort_month,
           date_diff('month', acquired, min(day) FILTER (day > acquired))::INTEGER AS came_back_in
    FROM (SELECT customer_id, transaction_date::DATE AS day, min(day) OVER (PARTITION BY customer_id) AS acquired
          FROM clean_transactions)
    GROUP BY customer_id, acquired
), periods AS (
    SELECT cohort_month, came_back_in AS cohort_period FROM customers WHERE came_back_in IS NOT NULL
    UNION SELECT cohort_month, 0 FROM customers
)
SELECT cohort_month, cohort_period,
       count(*) FILTER (came_back_in = cohort_period) AS new_repeat_customers,
       count(*) AS cohort_size,
       count(*) FILTER (came_back_in <= cohort_period) AS repeat_customers,
       repeat_customers / cohort_size AS repeat_share
FROM periods JOIN customers USING (cohort_month)
GROUP BY cohort_month, cohort_period
