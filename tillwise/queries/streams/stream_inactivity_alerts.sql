-- uses: streamed_lines
SELECT customer_id, transaction_date AS last_purchase_at, transaction_date + INTERVAL 90 DAY AS inactive_at,
       lead(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS returned_at,
       epoch_us(returned_at - transaction_date) / 864e8 AS gap_days
FROM (SELECT DISTINCT customer_id, transaction_date, as_of FROM streamed_lines)
QUALIFY coalesce(returned_at, as_of) >= inactive_at
