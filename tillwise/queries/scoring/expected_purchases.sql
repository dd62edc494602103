-- uses: training_scores
SELECT customer_id, exp_purchases_30d, exp_purchases_90d, exp_purchases_180d, exp_purchases_365d FROM training_scores
