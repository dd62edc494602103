-- uses: flagged_lines, clean_transactions
SELECT line_id, transaction_date, customer_id, invoice_id, stock_code, quantity, unit_price,
       CASE WHEN NOT has_valid_customer THEN 'drop_missing_customer_id'
            WHEN is_cancelled THEN 'exclude_cancellations'
            WHEN (quantity >= 1) IS NOT TRUE THEN 'filter_non_positive_quantity'
            WHEN (unit_price >= 0.001) IS NOT TRUE THEN 'filter_non_positive_price'
            WHEN quantity > 50000 OR unit_price > 50000 THEN 'filter_extreme_outliers'
            WHEN NOT is_valid_date THEN 'filter_invalid_dates'
            ELSE 'deduplicate_records' END AS step_name
FROM flagged_lines ANTI JOIN clean_transactions USING (line_id)
