-- uses: features_of_current_lines
SELECT customer_id, row_status, f.* EXCLUDE (as_of, customer_id)
FROM features_of_current_lines AS f
JOIN (
    SELECT customer_id, CASE count(file_id) WHEN 0 THEN 'none' WHEN count(*) THEN 'insert' ELSE 'update' END AS row_status
    FROM current_lines GROUP BY customer_id
) USING (customer_id)
