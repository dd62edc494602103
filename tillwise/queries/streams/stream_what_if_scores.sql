-- uses: request_validation, actions_of_segments_of_scored_requests
SELECT v.*, p_alive, clv_expected_90d, inactivity_prob_90d, action_segment, nba_recommended_action
FROM request_validation AS v LEFT JOIN actions_of_segments_of_scored_requests USING (request_id)
