-- uses: decile_bins, monitored_values
SELECT b.feature, bin_no, lower_edge, upper_edge,
       count(x) FILTER (is_baseline) AS baseline_count, count(x) FILTER (NOT is_baseline) AS target_count
FROM decile_bins AS b
LEFT JOIN monitored_values AS v
       ON v.feature = b.feature AND x >= lower_edge AND (x < upper_edge OR (is_last AND x = upper_edge))
GROUP BY ALL
