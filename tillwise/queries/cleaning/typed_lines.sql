-- uses: tidy_texts_of_named_lines
SELECT * FROM tidy_texts_of_named_lines
