-- Customers with an action, and the channel and cost of contacting them.
-- uses: {input}
SELECT routed.*, coalesce(cost_per_contact, 0.05) AS nba_estimated_cost
FROM (
    SELECT *,
           CASE WHEN nba_recommended_action = 'LOYALTY_REWARD' AND clv_expected_90d > 500 THEN 'direct_mail'
                WHEN nba_recommended_action = 'RETENTION' AND clv_expected_90d > 300 THEN 'sms'
                WHEN action_segment = 'Low Value Active' AND 'push' IN (SELECT channel FROM channel_costs) THEN 'push'
                ELSE 'email' END AS nba_channel
    FROM {input}
) AS routed
LEFT JOIN channel_costs ON channel = nba_channel
