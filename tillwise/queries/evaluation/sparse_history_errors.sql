-- uses: training_scores, holdout_outcomes
SELECT least(frequency + 1, 4)::INTEGER AS history_depth, count(*) AS customers,
       round_even(sum(y) / (100 * count(*)), 0) / 100 AS actual_mean,
       round_even(sum(f) / (100 * count(*)), 0) / 100 AS predicted_mean,
       round_even(sum(abs(f - y)) / (100 * count(*)), 0) / 100 AS mae,
       round_even(sqrt(avg((f - y) * (f - y))) / 100, 0) / 100 AS rmse
FROM (
    SELECT frequency, (clv_expected_90d * 10000)::HUGEINT AS f, (holdout_revenue * 10000)::HUGEINT AS y
    FROM training_scores JOIN holdout_outcomes USING (customer_id)
)
GROUP BY history_depth
