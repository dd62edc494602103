-- Lines with trimmed texts, defaults for missing ones, and numeric customer ids as plain integers.
-- uses: {input}
WITH trimmed AS (
    SELECT * REPLACE (
        coalesce(regexp_replace(invoice_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'nan') AS invoice_id,
        coalesce(regexp_replace(stock_code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'nan') AS stock_code,
        coalesce(regexp_replace(description, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS description,
        regexp_replace(customer_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS customer_id,
        coalesce(regexp_replace(country, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'Unknown') AS country)
    FROM {input}
)
SELECT * REPLACE (
    CASE WHEN lower(customer_id) IN ('', 'nan') THEN NULL
         WHEN regexp_full_match(customer_id, '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?')
              AND abs(try_cast(customer_id AS DOUBLE)) < 1e15
         THEN trunc(try_cast(customer_id AS DOUBLE))::BIGINT::VARCHAR
         ELSE customer_id END AS customer_id)
FROM trimmed
