-- uses: clean_transactions
SELECT split_name, count(line_id) AS line_count, count(DISTINCT customer_id) AS customers,
       coalesce(sum(revenue::DECIMAL(18, 4)), 0)::DOUBLE AS revenue,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (VALUES ('train'), ('holdout')) AS sides(split_name)
LEFT JOIN clean_transactions ON split_name = if(transaction_date <= TIMESTAMP '2010-12-09', 'train', 'holdout')
GROUP BY split_name
