-- The training customers under the current model.
-- uses: scores_of_features_of_training_lines
SELECT * FROM scores_of_features_of_training_lines WHERE is_current
