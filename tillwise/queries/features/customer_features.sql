-- uses: features_of_training_lines
SELECT * EXCLUDE (as_of) FROM features_of_training_lines
