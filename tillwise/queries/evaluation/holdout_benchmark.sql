-- Forecasts f and actuals y are in ten-thousandths of a pound.
-- uses: holdout_outcomes, discounted_clv, run_rate_baseline, rfm_baseline
WITH forecasts AS (
    SELECT customer_id, 'clv' AS predictor, clv_expected_90d AS forecast FROM discounted_clv
    UNION ALL SELECT customer_id, 'run_rate', predicted_revenue_90d FROM run_rate_baseline
    UNION ALL SELECT customer_id, 'rfm', predicted_revenue_90d FROM rfm_baseline
), outcomes AS (
    SELECT customer_id, 'holdout' AS actuals, holdout_revenue AS actual FROM holdout_outcomes
    UNION ALL SELECT customer_id, '90d', revenue_90d FROM holdout_outcomes
), pairs AS (
    SELECT actuals, predictor, (forecast * 10000)::HUGEINT AS f, (actual * 10000)::HUGEINT AS y,
           rank() OVER by_forecast + count(*) OVER by_forecast AS f_rank,
           rank() OVER by_actual + count(*) OVER by_actual AS y_rank
    FROM forecasts JOIN outcomes USING (customer_id)
    WINDOW by_forecast AS (PARTITION BY actuals, predictor ORDER BY forecast),
           by_actual AS (PARTITION BY actuals, predictor ORDER BY actual)
)
SELECT actuals, predictor,
       round_even(sum(abs(f - y)) / (100 * count(*)), 0) / 100 AS mae,
       round_even(sqrt(avg((f - y) * (f - y))) / 100, 0) / 100 AS rmse,
       round_even(sum(abs(f - y) * (y + 10000)) / (100 * sum(y + 10000)), 0) / 100 AS weighted_mae,
       CASE WHEN min(f) < max(f) AND min(y) < max(y)
            THEN round_even(round(1000 * corr(f_rank, y_rank), 9), 0) / 1000 END AS spearman,
       round_even(sum(f) / 100, 0) / 100 AS predicted_total,
       round_even(sum(y) / 100, 0) / 100 AS actual_total,
       round_even(10000 * sum(f - y) / greatest(sum(y), 10000), 0) / 100 AS bias_pct
FROM pairs
GROUP BY ALL
