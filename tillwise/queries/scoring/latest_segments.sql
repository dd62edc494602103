-- The customers of some lines with their scores, cut-offs and segment at the lines' cutoff.
-- uses: segments_of_standard_bounds_of_scores_of_features_of_{input}
SELECT * FROM segments_of_standard_bounds_of_scores_of_features_of_{input}
