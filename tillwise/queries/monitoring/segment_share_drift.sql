-- uses: action_segments, monitoring_scores
WITH sizes AS (
    SELECT action_segment, count(*) FILTER (is_baseline) AS b, count(*) FILTER (NOT is_baseline) AS t,
           sum(b) OVER () AS all_b, sum(t) OVER () AS all_t
    FROM (SELECT action_segment, true AS is_baseline FROM action_segments
          UNION ALL SELECT action_segment, false FROM monitoring_scores)
    GROUP BY action_segment
)
SELECT action_segment, round_even(10000 * b / all_b, 0) / 100 AS baseline_pct,
       round_even(10000 * t / all_t, 0) / 100 AS target_pct,
       round_even(10000 * (t * all_b - b * all_t) / (all_b * all_t), 0) / 100 AS drift_pct_points
FROM sizes
