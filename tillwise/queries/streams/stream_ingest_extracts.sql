-- uses: merged_lines
SELECT invoice_month, count(*) AS line_count, count(file_id) AS inserted_lines,
       count(DISTINCT customer_id) AS customers, sum(revenue::DECIMAL(18, 4))::DOUBLE AS revenue
FROM merged_lines
GROUP BY invoice_month
