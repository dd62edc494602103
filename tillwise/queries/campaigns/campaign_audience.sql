-- uses: action_segments
SELECT scenario_id, customer_id,
       row_number() OVER (PARTITION BY scenario_id ORDER BY clv_expected_90d DESC, customer_id) AS audience_rank,
       clv_expected_90d
FROM campaign_scenarios JOIN action_segments ON action_segment = target_segment
QUALIFY audience_rank <= coalesce(campaign_size, 1000)
