-- uses: flagged_lines
SELECT settings_id, count(line_id) AS kept_rows, count(DISTINCT customer_id) AS unique_customers,
       coalesce(round_even(sum(revenue_units) / 100, 0) / 100, 0) AS total_revenue
FROM run_settings
LEFT JOIN flagged_lines
       ON quantity BETWEEN min_quantity AND max_quantity_outlier
      AND unit_price BETWEEN min_unit_price AND max_price_outlier AND NOT isnan(max_price_outlier)
      AND is_valid_date
      AND (has_valid_customer OR NOT drop_missing_customer_id)
      AND NOT (is_cancelled AND exclude_cancellations)
      AND NOT (is_duplicate AND deduplicate)
GROUP BY settings_id
