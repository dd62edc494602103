-- uses: clean_transactions
SELECT customer_id, invoice_id, min(transaction_date) AS order_date,
       sum(revenue::DECIMAL(18, 4))::DOUBLE AS order_revenue, sum(quantity)::BIGINT AS order_items,
       count(DISTINCT stock_code) AS order_unique_skus, arg_min(country, line_id) AS country
FROM clean_transactions
GROUP BY customer_id, invoice_id
