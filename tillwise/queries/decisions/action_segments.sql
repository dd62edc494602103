-- uses: training_segments
SELECT customer_id, clv_expected_90d, inactivity_prob_90d, p_alive, action_segment FROM training_segments
