-- The training customers with their features, scores, cut-offs and segment.
-- uses: segments_of_standard_bounds_of_training_scores
SELECT * FROM segments_of_standard_bounds_of_training_scores
