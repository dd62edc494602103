-- uses: customer_features, rfm_scores
SELECT customer_id, rfm_segment, pence / 100 / members AS segment_mean_revenue,
       round_even(90 * pence / (365 * members), 0) / 100 AS predicted_revenue_90d
FROM (
    SELECT *, sum((total_revenue * 100)::BIGINT) OVER segment AS pence, count(*) OVER segment AS members
    FROM customer_features JOIN rfm_scores USING (customer_id)
    WINDOW segment AS (PARTITION BY rfm_segment)
)
