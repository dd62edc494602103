-- Each clean line once for each of the training, validation and monitoring dates that has seen it.
-- uses: clean_transactions
SELECT *
FROM clean_transactions
JOIN unnest(['2010-12-09', '2011-06-30', '2011-12-09']::TIMESTAMP[]) AS dates(as_of) ON transaction_date <= as_of
