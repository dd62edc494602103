-- uses: extract_fields, extract_header_check
SELECT file_id, line_no, line_text,
       CASE WHEN NOT accepted THEN 'file lacks columns: ' || missing_columns
            WHEN coalesce(line_text, '') = '' THEN 'empty line'
            WHEN contains(line_text, chr(10)) THEN 'line break in the record'
            WHEN fields IS NULL THEN 'bad quoting'
            WHEN len(fields) < 8 + extra_columns THEN 'too few fields'
            WHEN len(fields) > 8 + extra_columns THEN 'too many fields' END AS reason
FROM extract_lines JOIN extract_fields USING (file_id, line_no) JOIN extract_header_check USING (file_id)
WHERE reason IS NOT NULL
