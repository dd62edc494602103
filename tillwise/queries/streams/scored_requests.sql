-- The accepted requests under the current model, with the training population's cut-offs.
-- uses: scores_of_completed_requests, segment_thresholds
SELECT *, inactivity_prob_90d AS risk, 0.35::DOUBLE AS medium_risk, 0.60::DOUBLE AS high_risk
FROM scores_of_completed_requests, segment_thresholds
WHERE is_current
