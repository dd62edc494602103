-- Predicted p and observed y are in ten-thousandths.
-- uses: inactivity_risk, holdout_outcomes
WITH pairs AS (
    SELECT (inactivity_prob_90d * 10000)::BIGINT AS p, if(inactive_90d, 10000, 0) AS y
    FROM inactivity_risk JOIN holdout_outcomes USING (customer_id)
)
SELECT CASE WHEN p < 2000 THEN '0.00-0.20' WHEN p < 4000 THEN '0.20-0.40' WHEN p <= 6000 THEN '0.40-0.60'
            WHEN p < 8000 THEN '0.60-0.80' ELSE '0.80-1.00' END AS bin_label,
       count(*) AS customers,
       round_even(sum(p) / (10 * count(*)), 0) / 1000 AS mean_predicted_prob,
       round_even(sum(y) / (10 * count(*)), 0) / 1000 AS observed_inactivity_rate,
       round_even(abs(sum(p - y)) / (10 * count(*)), 0) / 1000 AS abs_calibration_gap,
       (SELECT round_even(sum((p - y) * (p - y)) / (10000 * count(*)), 0) / 10000 FROM pairs) AS brier_score
FROM pairs
GROUP BY bin_label
