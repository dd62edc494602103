-- uses: scores_of_features_of_training_lines, holdout_outcomes
SELECT *, (row_number() OVER (ORDER BY mae, model_id DESC))::INTEGER AS mae_rank
FROM (
    SELECT model_id, is_current, sum(clv_expected_90d::DECIMAL(18, 2))::DOUBLE AS predicted_total,
           sum(abs(clv_expected_90d - revenue_90d)::DECIMAL(18, 4))::DOUBLE / count(*) AS mae,
           sqrt(avg(pow(clv_expected_90d - revenue_90d, 2))) AS rmse,
           sum(pow(inactivity_prob_90d - inactive_90d::INTEGER, 2)::DECIMAL(18, 8))::DOUBLE / count(*) AS brier_score
    FROM scores_of_features_of_training_lines JOIN holdout_outcomes USING (customer_id)
    GROUP BY ALL
)
