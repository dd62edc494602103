-- The merged lines, with the latest of them as cutoff.
-- uses: merged_lines
SELECT *, max(transaction_date) OVER () AS as_of FROM merged_lines
