-- The bins between each measure's distinct baseline deciles.
-- uses: monitored_values
WITH deciles AS (
    SELECT feature, list_transform(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]),
                                   lambda edge: round(edge, 6)) AS q
    FROM monitored_values WHERE is_baseline GROUP BY feature
), edges AS (
    SELECT DISTINCT feature, unnest([q[1] - 0.00001] || q[2:10] || [q[11] + 0.00001]) AS lower_edge FROM deciles
)
SELECT feature, (row_number() OVER upward)::INTEGER AS bin_no, lower_edge, lead(lower_edge) OVER upward AS upper_edge,
       lead(lower_edge, 2) OVER upward IS NULL AS is_last
FROM edges
WINDOW upward AS (PARTITION BY feature ORDER BY lower_edge)
QUALIFY upper_edge IS NOT NULL
