-- uses: clean_transactions
SELECT customer_id,
       coalesce(sum(revenue::DECIMAL(18, 4)) FILTER (is_later), 0)::DOUBLE AS holdout_revenue,
       coalesce(sum(revenue::DECIMAL(18, 4)) FILTER (is_soon), 0)::DOUBLE AS revenue_90d,
       NOT bool_or(is_soon) AS inactive_90d
FROM (
    SELECT *, transaction_date > TIMESTAMP '2010-12-09' AS is_later,
           is_later AND transaction_date <= TIMESTAMP '2011-03-09' AS is_soon
    FROM clean_transactions
)
GROUP BY customer_id
HAVING NOT bool_and(is_later)
