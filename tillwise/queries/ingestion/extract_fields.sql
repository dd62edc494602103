-- Each delivered line's unquoted fields, null if the line is empty, badly quoted, or a record that spans lines.
SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       CASE WHEN line_text <> '' AND (is_header OR NOT contains(line_text, chr(10)))
                 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN list_transform(
                regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
                lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''))
       END AS fields
FROM extract_lines
