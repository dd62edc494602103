-- uses: next_best_action, discounted_clv
WITH admitted AS (
    SELECT 'all' AS queue_name, 50 AS places, * FROM next_best_action
    UNION ALL
    SELECT 'nurture', 200, * FROM next_best_action
    WHERE nba_priority IN ('MEDIUM', 'LOW') AND nba_recommended_action IN ('UPSELL', 'CROSS_SELL', 'LOW_COST_ENGAGEMENT')
)
SELECT queue_name, (row_number() OVER in_line)::INTEGER AS queue_position, customer_id, action_segment,
       nba_recommended_action, nba_priority, nba_channel, clv_expected_90d, nba_expected_incremental_value,
       nba_estimated_cost
FROM admitted JOIN discounted_clv USING (customer_id)
WINDOW in_line AS (PARTITION BY queue_name ORDER BY nba_priority, nba_expected_incremental_value DESC, customer_id)
QUALIFY queue_position <= places
