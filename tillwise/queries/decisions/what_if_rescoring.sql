-- uses: actions_of_segments_of_standard_bounds_of_scores_of_edited_customers, action_segments
SELECT customer_id, status AS row_status, customer_tenure_days, e.p_alive, e.clv_expected_90d, e.inactivity_prob_90d,
       s.action_segment AS previous_segment, e.action_segment, nba_recommended_action, nba_expected_incremental_value
FROM actions_of_segments_of_standard_bounds_of_scores_of_edited_customers AS e
LEFT JOIN action_segments AS s USING (customer_id)
