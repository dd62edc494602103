-- uses: flagged_lines
SELECT customer_id, count(*) AS line_count, count(*) FILTER (is_return) AS return_lines,
       count(DISTINCT invoice_id) AS invoices, count(DISTINCT invoice_id) FILTER (is_cancelled) AS cancelled_invoices,
       return_lines / line_count AS return_rate, cancelled_invoices / invoices AS cancellation_rate
FROM flagged_lines
WHERE has_valid_customer AND is_valid_date AND NOT is_duplicate
GROUP BY customer_id
