-- uses: training_scores
SELECT customer_id, frequency, p_alive FROM training_scores
