-- Segmented customers with their segment's action, priority and added value.
-- uses: {input}
SELECT *, round_even(round(100 * clv_expected_90d) * uplift_pct / 100, 0) / 100 AS nba_expected_incremental_value
FROM {input}
JOIN (VALUES
    ('Champions / High Value Active', 'LOYALTY_REWARD', 'HIGH', 8),
    ('High Value At Risk', 'RETENTION', 'HIGH', 18),
    ('Growing Customer', 'UPSELL', 'MEDIUM', 12),
    ('Loyal Mid Value', 'CROSS_SELL', 'MEDIUM', 10),
    ('New Customer', 'LOW_COST_ENGAGEMENT', 'MEDIUM', 15),
    ('Reactivation Candidate', 'REACTIVATION', 'MEDIUM', 10),
    ('Low Value Active', 'LOW_COST_ENGAGEMENT', 'LOW', 5),
    ('Dormant', 'NO_ACTION', 'LOW', 0)
) AS plays(action_segment, nba_recommended_action, nba_priority, uplift_pct) USING (action_segment)
