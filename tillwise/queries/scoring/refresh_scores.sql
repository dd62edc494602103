-- uses: channels_of_actions_of_latest_segments_of_current_lines, latest_segments_of_streamed_lines, feature_store_upsert
SELECT customer_id, row_status, frequency, total_revenue, p_alive, clv_expected_90d, inactivity_prob_90d,
       previous_segment, action_segment, nba_recommended_action, nba_channel, nba_estimated_cost,
       nba_expected_incremental_value, model_id, as_of, low_clv, high_clv, median_revenue
FROM channels_of_actions_of_latest_segments_of_current_lines
JOIN (SELECT customer_id, row_status FROM feature_store_upsert) USING (customer_id)
LEFT JOIN (SELECT customer_id, action_segment AS previous_segment FROM latest_segments_of_streamed_lines) USING (customer_id)
