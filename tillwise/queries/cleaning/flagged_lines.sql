-- The typed lines with their quality flags, and their revenue in ten-thousandths of a pound.
-- uses: typed_lines
SELECT *,
       invoice_id LIKE 'C%' AS is_cancelled,
       invoice_id LIKE 'C%' OR coalesce(quantity < 0, false) AS is_return,
       customer_id IS NOT NULL AS has_valid_customer,
       coalesce(unit_price > 0, false) AS has_positive_price,
       coalesce(quantity > 0, false) AS has_positive_quantity,
       coalesce(transaction_date BETWEEN TIMESTAMP '2009-12-01' AND TIMESTAMP '2011-12-31', false) AS is_valid_date,
       row_number() OVER (PARTITION BY invoice_id, stock_code, customer_id, transaction_date, quantity, unit_price
                          ORDER BY line_id) > 1 AS is_duplicate,
       round_even((quantity * try_cast(unit_price AS DECIMAL(19, 8)) * 10000)::DOUBLE, 0) AS revenue_units
FROM typed_lines
