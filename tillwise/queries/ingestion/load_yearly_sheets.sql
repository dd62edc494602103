SELECT * FROM invoice_lines WHERE sheet_source IN ('Year 2009-2010', 'Year 2010-2011')
