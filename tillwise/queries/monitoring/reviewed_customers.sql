-- The scored customers of the three dates, with each date's cut-offs.
-- uses: standard_bounds_of_scores_of_features_of_reviewed_lines
SELECT * FROM standard_bounds_of_scores_of_features_of_reviewed_lines
