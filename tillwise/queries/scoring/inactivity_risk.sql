-- uses: training_scores
SELECT customer_id, inactivity_prob_30d, inactivity_prob_60d, inactivity_prob_90d,
       CASE WHEN inactivity_prob_90d <= 0.35 THEN 'LOW' WHEN inactivity_prob_90d <= 0.60 THEN 'MEDIUM' ELSE 'HIGH' END
           AS inactivity_risk_tier
FROM training_scores
