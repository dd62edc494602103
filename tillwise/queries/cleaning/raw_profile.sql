WITH cells AS (
    SELECT 'invoice' AS column_name, invoice IS NULL AS missing, NULL::DOUBLE AS x FROM invoice_lines
    UNION ALL SELECT 'stockcode', stockcode IS NULL, NULL FROM invoice_lines
    UNION ALL SELECT 'description', description IS NULL, NULL FROM invoice_lines
    UNION ALL SELECT 'quantity', quantity IS NULL, quantity FROM invoice_lines
    UNION ALL SELECT 'invoicedate', invoicedate IS NULL, NULL FROM invoice_lines
    UNION ALL SELECT 'price', coalesce(isnan(price), true), if(isfinite(price), price, NULL) FROM invoice_lines
    UNION ALL SELECT 'customer_id', customer_id IS NULL, NULL FROM invoice_lines
    UNION ALL SELECT 'country', country IS NULL, NULL FROM invoice_lines
)
SELECT column_name, count(*) FILTER (NOT missing) AS filled_rows, count(*) FILTER (missing) AS null_rows,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cells
GROUP BY column_name
