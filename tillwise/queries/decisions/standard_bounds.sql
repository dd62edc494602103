-- Scored customers with the default cut-offs of their own date's population.
-- uses: {input}
SELECT *, inactivity_prob_90d AS risk, 0.35::DOUBLE AS medium_risk, 0.60::DOUBLE AS high_risk,
       round(quantile_cont(clv_expected_90d, 0.25) OVER population, 8) AS low_clv,
       round(quantile_cont(clv_expected_90d, 0.75) OVER population, 8) AS high_clv,
       round(quantile_cont(total_revenue, 0.5) OVER population, 8) AS median_revenue
FROM {input}
WHERE is_current
WINDOW population AS (PARTITION BY as_of)
