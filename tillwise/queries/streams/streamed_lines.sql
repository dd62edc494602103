-- All clean lines, with the latest of them as cutoff.
-- uses: clean_transactions
SELECT *, max(transaction_date) OVER () AS as_of FROM clean_transactions
