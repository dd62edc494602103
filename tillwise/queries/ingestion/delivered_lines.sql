-- The well-formed lines of accepted files, with their numbers and dates read.
-- uses: extract_fields, extract_columns
WITH layouts AS (
    SELECT file_id, width, list(place ORDER BY column_no) AS places
    FROM extract_columns GROUP BY ALL HAVING count(place) = 8
), picked AS (
    SELECT file_id, line_no,
           list_transform(places, lambda place: regexp_replace(fields[place], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS f,
           list_transform(f, lambda text: if(regexp_full_match(text, '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?'),
                                             try_cast(text AS DOUBLE), NULL)) AS number
    FROM extract_fields JOIN layouts USING (file_id)
    WHERE NOT is_header AND len(fields) = width
)
SELECT file_id, line_no, f[1] AS invoice_id, f[2] AS stock_code, f[3] AS description,
       CASE WHEN abs(number[4]) < 1e15 AND number[4] = trunc(number[4]) THEN number[4]::BIGINT END AS quantity,
       CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND f[5] > '0001'
            THEN try_cast(f[5] AS TIMESTAMP) END AS transaction_date,
       CASE WHEN isfinite(number[6]) THEN number[6] END AS unit_price,
       f[7] AS customer_id, f[8] AS country
FROM picked
