-- uses: training_scores, next_best_action
SELECT customer_id, p_alive IS NOT NULL AS found, p_alive, exp_purchases_90d, clv_expected_90d, inactivity_prob_90d,
       action_segment, nba_recommended_action, nba_channel
FROM (SELECT DISTINCT customer_id FROM score_requests WHERE customer_id IS NOT NULL)
LEFT JOIN training_scores USING (customer_id)
LEFT JOIN next_best_action USING (customer_id)
