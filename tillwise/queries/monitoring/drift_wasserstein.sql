-- uses: monitored_values
WITH steps AS (
    SELECT *, lead(x) OVER upward - x AS width,
           count(*) FILTER (is_baseline) OVER upward / count(*) FILTER (is_baseline) OVER measure
           - count(*) FILTER (NOT is_baseline) OVER upward / count(*) FILTER (NOT is_baseline) OVER measure AS gap
    FROM monitored_values
    WINDOW measure AS (PARTITION BY feature), upward AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, sum(width * abs(gap)) AS distance,
       avg(x) FILTER (is_baseline) AS baseline_mean, avg(x) FILTER (NOT is_baseline) AS target_mean
FROM steps
GROUP BY feature
