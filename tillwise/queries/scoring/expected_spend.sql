-- uses: training_scores
SELECT customer_id, is_repeat, exp_avg_monetary FROM training_scores
