-- Each bin's share of the baseline and of the customers at the monitoring date.
-- uses: drift_histograms, monitored_customers
SELECT DATE '2011-12-09' AS snapshot_date, feature,
       baseline_count / sum(baseline_count) OVER (PARTITION BY feature) AS b,
       target_count / (SELECT count(*) FROM monitored_customers) AS t
FROM drift_histograms
