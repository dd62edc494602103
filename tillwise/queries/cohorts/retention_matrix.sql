-- uses: cohort_summary
SELECT cohort_month, COLUMNS('^[0-9]+$') AS "period_\0"
FROM (
    PIVOT cohort_summary
    ON cohort_period IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23, 24)
    USING max(retention_rate) GROUP BY cohort_month
)
