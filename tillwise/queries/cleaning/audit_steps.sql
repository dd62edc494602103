-- uses: flagged_lines, validation_checks
WITH steps(step_no, step_name, checks) AS (VALUES
    (1, 'drop_missing_customer_id', 'Missing customer IDs'),
    (2, 'exclude_cancellations', 'Cancellations'),
    (3, 'filter_non_positive_quantity', 'Non-positive quantity'),
    (4, 'filter_non_positive_price', 'Non-positive price'),
    (5, 'filter_extreme_outliers', '% outliers'),
    (6, 'filter_invalid_dates', 'Invalid dates'),
    (7, 'deduplicate_records', 'Exact duplicates')
), fates AS (
    SELECT CASE WHEN NOT has_valid_customer THEN 1
                WHEN is_cancelled THEN 2
                WHEN (quantity >= 1) IS NOT TRUE THEN 3
                WHEN (unit_price >= 0.001) IS NOT TRUE THEN 4
                WHEN quantity > 50000 OR unit_price > 50000 THEN 5
                WHEN NOT is_valid_date THEN 6
                WHEN is_duplicate THEN 7
                ELSE 8 END AS dropped_at
    FROM flagged_lines
)
SELECT step_no, step_name,
       (SELECT sum(offending_rows) FROM validation_checks WHERE check_name LIKE checks)::BIGINT AS rows_affected,
       (SELECT count(*) FROM fates WHERE dropped_at > step_no) AS remaining_rows,
       (SELECT count(*) FROM fates WHERE dropped_at = step_no) AS newly_dropped
FROM steps
