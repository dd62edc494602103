-- Every value of the six monitored measures in both populations.
-- uses: reviewed_customers
UNPIVOT (
    SELECT as_of = TIMESTAMP '2010-12-09' AS is_baseline, frequency::DOUBLE AS frequency, customer_tenure_days,
           total_revenue, average_order_value, clv_expected_90d, inactivity_prob_90d
    FROM reviewed_customers WHERE as_of <> TIMESTAMP '2011-06-30'
) ON COLUMNS(* EXCLUDE is_baseline) INTO NAME feature VALUE x
