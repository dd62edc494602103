-- uses: survival_target
WITH steps AS (
    SELECT duration_days, (sum(count(*)) OVER (ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (event_observed) AS event_count, count(*) FILTER (NOT event_observed) AS censored_count
    FROM survival_target GROUP BY duration_days
)
SELECT row_number() OVER so_far AS step_no, *, product(1 - event_count / at_risk) OVER so_far AS survival
FROM steps
WINDOW so_far AS (ORDER BY duration_days)
