-- uses: merged_lines
SELECT * EXCLUDE (line_no, line_id) FROM merged_lines
