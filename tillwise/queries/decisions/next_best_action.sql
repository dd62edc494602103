-- uses: channels_of_actions_of_training_segments
SELECT customer_id, action_segment, nba_recommended_action, nba_priority, nba_channel,
       nba_estimated_cost, nba_expected_incremental_value,
       CASE WHEN risk >= 0.60 OR p_alive < 0.40 THEN 'HIGH' WHEN risk >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS nba_risk_level
FROM channels_of_actions_of_training_segments
