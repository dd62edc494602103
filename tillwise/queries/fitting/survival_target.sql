-- uses: training_lines
WITH visits AS (
    SELECT *, lead(bought_at) OVER (PARTITION BY customer_id ORDER BY bought_at) AS next_at
    FROM (SELECT DISTINCT as_of, customer_id, transaction_date AS bought_at FROM training_lines)
), spells AS (
    SELECT customer_id, as_of, min(bought_at) AS first_at,
           min(bought_at + INTERVAL 90 DAY) FILTER (next_at >= bought_at + INTERVAL 90 DAY) AS event_at
    FROM visits GROUP BY ALL
)
SELECT customer_id, greatest(epoch_us(coalesce(event_at, as_of) - first_at) / 864e8, 1) AS duration_days,
       event_at IS NOT NULL AS event_observed
FROM spells
