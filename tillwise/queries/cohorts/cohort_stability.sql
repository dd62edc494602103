-- uses: cohort_summary
SELECT *
FROM (
    SELECT count(*) AS total_cohorts, round_even(10 * sum(cohort_size) / count(*), 0) / 10 AS avg_cohort_size,
           min(cohort_size) AS min_cohort_size, max(cohort_size) AS max_cohort_size
    FROM cohort_summary WHERE cohort_period = 0
), (
    SELECT coalesce(round_even(sum(rate) / count(*), 0), 0) / 10000 AS avg_period_1_retention,
           coalesce(round_even(stddev_samp(rate), 0), 0) / 10000 AS std_period_1_retention,
           coalesce(min(rate), 0) / 10000 AS period_1_retention_min,
           coalesce(max(rate), 0) / 10000 AS period_1_retention_max
    FROM (SELECT round(retention_rate * 10000) AS rate FROM cohort_summary WHERE cohort_period = 1)
)
