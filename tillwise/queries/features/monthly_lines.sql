-- Each clean line once for every month start that has seen it.
-- uses: clean_transactions
SELECT *
FROM clean_transactions
JOIN generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2011-12-01', INTERVAL 1 MONTH) AS starts(as_of)
  ON transaction_date <= as_of
