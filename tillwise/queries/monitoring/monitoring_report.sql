-- uses: drift_psi, segment_transitions, segment_share_drift
SELECT (SELECT count(*) FROM action_segments) AS baseline_customers,
       (SELECT count(*) FROM monitoring_scores) AS target_customers,
       max(psi) AS max_psi,
       first(feature ORDER BY psi DESC, feature) AS worst_feature,
       (count(*) FILTER (status <> 'STABLE'))::INTEGER AS drifting_features,
       CASE WHEN max_psi < 0.10 THEN 'HEALTHY' WHEN max_psi < 0.25 THEN 'WARNING' ELSE 'ALERT' END AS overall_status,
       (SELECT max(agreement_rate) FROM segment_transitions) AS agreement_rate,
       (SELECT max(abs(drift_pct_points)) FROM segment_share_drift) AS largest_share_drift
FROM drift_psi
WHERE feature <> 'inactivity_prob_90d'
