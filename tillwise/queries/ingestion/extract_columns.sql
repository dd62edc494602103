-- Where each file's header has each required column; null where it lacks it.
-- uses: extract_fields
SELECT file_id, column_no, spellings[1] AS column_name, coalesce(len(fields), 0) AS width,
       list_min(list_transform(spellings, lambda spelling: list_position(fields, spelling))) AS place
FROM extract_fields, (VALUES
    (1, ['invoice_id', 'Invoice', 'invoice']),
    (2, ['stock_code', 'StockCode', 'stockcode']),
    (3, ['description', 'Description']),
    (4, ['quantity', 'Quantity']),
    (5, ['transaction_date', 'InvoiceDate', 'invoicedate']),
    (6, ['unit_price', 'Price', 'price', 'UnitPrice']),
    (7, ['customer_id', 'Customer ID', 'CustomerID']),
    (8, ['country', 'Country'])) AS required(column_no, spellings)
WHERE is_header
