-- The first copy of every stored or delivered purchase, with a line id in order of arrival.
-- uses: clean_transactions, ingest_extracts
WITH candidates AS (
    SELECT * EXCLUDE (line_id), NULL::BIGINT AS file_id, line_id AS line_no FROM clean_transactions
    UNION ALL BY NAME
    SELECT *, round_even((quantity * unit_price::DECIMAL(19, 8) * 10000)::DOUBLE, 0) / 10000 AS revenue,
           strftime(transaction_date, '%Y-%m') AS invoice_month
    FROM ingest_extracts
    WHERE customer_id IS NOT NULL AND invoice_id NOT LIKE 'C%'
      AND quantity BETWEEN 1 AND 50000 AND unit_price BETWEEN 0.001 AND 50000
      AND transaction_date BETWEEN TIMESTAMP '2009-12-01' AND TIMESTAMP '2011-12-31'
)
SELECT *, row_number() OVER (ORDER BY file_id NULLS FIRST, line_no) AS line_id
FROM candidates
QUALIFY row_number() OVER (PARTITION BY invoice_id, stock_code, customer_id, transaction_date, quantity, unit_price
                           ORDER BY file_id NULLS FIRST, line_no) = 1
