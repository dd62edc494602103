-- uses: flagged_lines
WITH days AS (
    SELECT transaction_date::DATE AS sale_day, count(*) AS n, count(*) FILTER (NOT has_valid_customer) AS guests,
           count(*) FILTER (unit_price < 0) AS negatives
    FROM flagged_lines WHERE is_valid_date GROUP BY ALL
), pooled AS (
    SELECT *, sum(n) OVER earlier AS prior_n, sum(guests) OVER earlier AS prior_guests,
           sum(negatives) OVER earlier AS prior_negatives
    FROM days
    WINDOW earlier AS (ORDER BY sale_day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT sale_day, n AS line_count, guests / n AS guest_share, negatives / n AS negative_price_share,
       prior_guests / prior_n AS prior_guest_share, prior_negatives / prior_n AS prior_negative_price_share,
       coalesce(guests * prior_n > 2 * prior_guests * n, false) AS guest_alert,
       coalesce(negatives * prior_n > 2 * prior_negatives * n, false) AS price_alert
FROM pooled
