-- uses: flagged_lines
SELECT line_id, invoice_id, customer_id, is_cancelled, is_return, has_valid_customer, has_positive_price,
       has_positive_quantity, is_valid_date, is_duplicate
FROM flagged_lines
