-- uses: clean_transactions
SELECT (SELECT count(*) FROM invoice_lines) AS initial_rows,
       count(*) AS clean_rows,
       round_even(10000 * count(*) / (SELECT greatest(count(*), 1) FROM invoice_lines), 0) / 100 AS retention_rate_pct,
       coalesce(round_even((sum(revenue::DECIMAL(18, 4)) * 100)::DOUBLE, 0) / 100, 0) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT invoice_id) AS unique_invoices,
       count(DISTINCT stock_code) AS unique_products,
       min(transaction_date)::DATE AS min_transaction_date,
       max(transaction_date)::DATE AS max_transaction_date
FROM clean_transactions
