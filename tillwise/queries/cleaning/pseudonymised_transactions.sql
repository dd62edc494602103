-- uses: clean_transactions
SELECT line_id, printf('CUST_%06d', dense_rank() OVER (ORDER BY first_line)) AS customer_id,
       invoice_id, transaction_date, revenue
FROM (SELECT *, min(line_id) OVER (PARTITION BY customer_id) AS first_line FROM clean_transactions)
