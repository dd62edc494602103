-- uses: training_segments
SELECT action_segment, count(*) AS customers,
       sum(clv_expected_90d::DECIMAL(18, 2))::DOUBLE / count(*) AS mean_clv_90d,
       sum(inactivity_prob_90d::DECIMAL(18, 4))::DOUBLE / count(*) AS mean_risk,
       sum(p_alive::DECIMAL(18, 4))::DOUBLE / count(*) AS mean_p_alive,
       sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM training_segments
GROUP BY action_segment
