-- uses: action_segments, clean_transactions
SELECT count(*) AS customers, (SELECT count(*) FROM clean_transactions) AS clean_lines,
       sum(clv_expected_90d::DECIMAL(18, 2))::DOUBLE / count(*) AS mean_clv_90d,
       count(*) FILTER (inactivity_prob_90d >= 0.60) AS high_risk_customers,
       sum(p_alive::DECIMAL(18, 4))::DOUBLE / count(*) AS mean_p_alive
FROM action_segments
