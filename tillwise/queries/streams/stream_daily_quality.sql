-- uses: flagged_lines
SELECT if(is_valid_date, strftime(transaction_date, '%Y-%m-%d'), 'invalid') AS sale_day,
       count(*) AS line_count,
       count(*) FILTER (NOT has_valid_customer) AS missing_customer_rows,
       count(*) FILTER (is_cancelled) AS cancelled_rows,
       count(*) FILTER (quantity <= 0) AS non_positive_quantity_rows,
       count(*) FILTER (unit_price <= 0) AS non_positive_price_rows,
       count(*) FILTER (quantity > 50000 OR unit_price > 50000) AS outlier_rows
FROM flagged_lines
GROUP BY sale_day
