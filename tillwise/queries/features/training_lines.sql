-- The clean lines up to the training cutoff.
-- uses: clean_transactions
SELECT *, TIMESTAMP '2010-12-09' AS as_of FROM clean_transactions WHERE transaction_date <= as_of
