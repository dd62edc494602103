-- uses: training_scores
SELECT customer_id, exp_avg_monetary, exp_purchases_90d,
       clv_expected_30d, clv_expected_90d, clv_expected_180d, clv_expected_365d
FROM training_scores
