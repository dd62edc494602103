-- uses: flagged_lines
SELECT line_id, invoice_id, stock_code, description, quantity, transaction_date, unit_price, customer_id, country,
       revenue_units / 10000 AS revenue, strftime(transaction_date, '%Y-%m') AS invoice_month
FROM flagged_lines
WHERE has_valid_customer AND NOT is_cancelled AND is_valid_date AND NOT is_duplicate
  AND quantity BETWEEN 1 AND 50000 AND unit_price BETWEEN 0.001 AND 50000
