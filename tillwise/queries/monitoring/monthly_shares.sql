-- Each bin's share of the baseline and of every monthly snapshot after training.
-- uses: drift_histograms, decile_bins, feature_snapshots
WITH later AS (
    UNPIVOT (
        SELECT snapshot_date, frequency::DOUBLE AS frequency, customer_tenure_days, total_revenue, average_order_value
        FROM feature_snapshots WHERE snapshot_date >= DATE '2011-01-01'
    ) ON COLUMNS(* EXCLUDE snapshot_date) INTO NAME feature VALUE x
)
SELECT snapshot_date, feature, count(*) AS target_customers,
       count(*) FILTER (x >= lower_edge AND (x < upper_edge OR (is_last AND x = upper_edge))) AS inside,
       baseline_count / sum(baseline_count) OVER (PARTITION BY snapshot_date, feature) AS b,
       inside / target_customers AS t
FROM drift_histograms NATURAL JOIN decile_bins JOIN later USING (feature)
GROUP BY snapshot_date, feature, bin_no, baseline_count
