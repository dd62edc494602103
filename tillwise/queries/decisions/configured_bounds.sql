-- Each training customer with the cut-offs of every valid configuration.
-- uses: training_segments
WITH positions AS (
    SELECT *, (len(sorted) - 1) * low_value_clv_percentile::DECIMAL(18, 9) AS low_at,
           (len(sorted) - 1) * high_value_clv_percentile::DECIMAL(18, 9) AS high_at
    FROM run_settings, (SELECT list(clv_expected_90d ORDER BY clv_expected_90d) AS sorted FROM training_segments)
    WHERE COLUMNS('_(percentile|prob)$') BETWEEN 0 AND 1
), bounds AS (
    SELECT settings_id, medium_risk_inactivity_prob, high_risk_inactivity_prob,
           list_transform([low_at, high_at], lambda place: round(
               sorted[floor(place)::BIGINT + 1] * (1 - place % 1) + sorted[ceil(place)::BIGINT + 1] * (place % 1), 8)) AS clv
    FROM positions
)
SELECT settings_id, action_segment AS standard_segment,
       c.* EXCLUDE (action_segment, is_low, is_high) REPLACE (
           clv[1] AS low_clv, clv[2] AS high_clv,
           medium_risk_inactivity_prob AS medium_risk, high_risk_inactivity_prob AS high_risk)
FROM training_segments AS c, bounds
