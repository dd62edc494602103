-- uses: action_segments, monitoring_scores
WITH moves AS (
    SELECT b.action_segment AS baseline_segment, t.action_segment AS target_segment, count(*) AS customers
    FROM action_segments AS b JOIN monitoring_scores AS t USING (customer_id) GROUP BY ALL
)
SELECT *, round_even(10000 * customers / sum(customers) OVER (PARTITION BY baseline_segment), 0) / 10000 AS row_share,
       (sum(customers) OVER ())::BIGINT AS evaluated_customers,
       round_even(10000 * sum(if(baseline_segment = target_segment, customers, 0)) OVER () / evaluated_customers, 0) / 10000
           AS agreement_rate
FROM moves
