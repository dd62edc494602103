-- uses: cohort_summary
SELECT 'heat' AS chart, cohort_month, cohort_period, round_even(round(retention_rate * 10000) / 10, 0) / 10 AS chart_value
FROM cohort_summary
WHERE cohort_period IN (SELECT DISTINCT cohort_period FROM cohort_summary ORDER BY 1 LIMIT 12)
UNION ALL
SELECT 'retention', cohort_month, cohort_period, round(100 * retention_rate, 2)
FROM cohort_summary
WHERE cohort_month IN (SELECT DISTINCT cohort_month FROM cohort_summary ORDER BY 1 LIMIT 6)
UNION ALL
SELECT 'revenue', cohort_month, cohort_period, cumulative_clv FROM cohort_summary WHERE cohort_period <= 12
