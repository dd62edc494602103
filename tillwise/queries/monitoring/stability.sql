-- The population stability index of bins that carry their raw shares b and t.
-- uses: {input}
WITH scaled AS (
    SELECT snapshot_date, feature, (b + 0.0001) / sum(b + 0.0001) OVER histogram AS b,
           (t + 0.0001) / sum(t + 0.0001) OVER histogram AS t
    FROM {input} WINDOW histogram AS (PARTITION BY snapshot_date, feature)
)
SELECT snapshot_date, feature, round(sum((t - b) * ln(t / b)), 4) AS psi,
       CASE WHEN psi < 0.10 THEN 'STABLE' WHEN psi < 0.25 THEN 'MODERATE_DRIFT' ELSE 'SIGNIFICANT_DRIFT' END AS status
FROM scaled
GROUP BY snapshot_date, feature
