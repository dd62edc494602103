-- uses: extract_columns
SELECT file_id, count(place) = 8 AS accepted,
       coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (place IS NULL), '') AS missing_columns,
       (max(width) - count(place))::INTEGER AS extra_columns,
       (SELECT count(*) - 1 FROM extract_lines AS l WHERE l.file_id = c.file_id) AS data_lines
FROM extract_columns AS c
GROUP BY file_id
