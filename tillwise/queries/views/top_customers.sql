-- uses: actions_of_training_segments
SELECT list_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY clv_expected_90d DESC, customer_id))::INTEGER AS value_rank,
       customer_id, action_segment, clv_expected_90d, p_alive, inactivity_prob_90d, nba_recommended_action
FROM (SELECT *, unnest(['All', action_segment]) AS list_name FROM actions_of_training_segments)
QUALIFY value_rank <= 100
