-- uses: clean_transactions
SELECT invoice_id, stock_code, customer_id, transaction_date, quantity, unit_price, revenue, invoice_month
FROM clean_transactions
