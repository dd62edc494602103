-- The raw lines under their standard names.
SELECT line_id, invoice AS invoice_id, stockcode AS stock_code, description, quantity,
       invoicedate AS transaction_date, CASE WHEN NOT isnan(price) THEN price END AS unit_price,
       customer_id, country
FROM invoice_lines
