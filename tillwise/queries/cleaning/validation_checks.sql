-- uses: flagged_lines
UNPIVOT (
    SELECT count(*) FILTER (NOT has_valid_customer) AS "Missing customer IDs",
           count(*) FILTER (is_cancelled) AS "Cancellations",
           count(*) FILTER (quantity <= 0) AS "Non-positive quantity",
           count(*) FILTER (unit_price <= 0) AS "Non-positive price",
           count(*) FILTER (quantity > 50000) AS "Quantity outliers",
           count(*) FILTER (unit_price > 50000) AS "Price outliers",
           count(*) FILTER (NOT is_valid_date) AS "Invalid dates",
           count(*) FILTER (is_duplicate) AS "Exact duplicates"
    FROM flagged_lines
) ON COLUMNS(*) INTO NAME check_name VALUE offending_rows
