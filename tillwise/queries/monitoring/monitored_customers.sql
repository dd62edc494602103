-- The customers of the monitoring date, all at the assumed risk.
-- uses: reviewed_customers
SELECT * REPLACE (0.5::DOUBLE AS risk) FROM reviewed_customers WHERE as_of = TIMESTAMP '2011-12-09'
