-- uses: tidy_texts_of_delivered_lines
SELECT * FROM tidy_texts_of_delivered_lines
