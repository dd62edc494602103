-- Customers scored with every stored model, by the textbook formulas. Expected purchases sum the
-- hypergeometric series term by term, with the factor a + b + x - 1 multiplied in.
-- uses: {input}
WITH terms AS (
    SELECT c.*, m.*, model_id = (SELECT max(model_id) FROM stored_models) AS is_current,
           purchase_r + frequency AS rx, purchase_b + frequency AS bx, purchase_a + bx - 1 AS cx,
           purchase_alpha + customer_tenure_days AS exposure, spend_p * frequency + spend_q - 1 AS divisor,
           frequency > 0 AND monetary_value > 0 AS is_repeat,
           if(frequency = 0, 1, 1 / (1 + purchase_a / (bx - 1) * pow(exposure / (purchase_alpha + recency_days), rx)))
               AS alive
    FROM {input} AS c, stored_models AS m
), forecasts AS (
    SELECT *,
           list_transform([30, 90, 180, 365], lambda h: round(
               alive / (purchase_a - 1) * (cx - cx * pow(exposure / (exposure + h), rx) - list_sum(list_transform(
                   range(1, (60 + (3 * rx + 40) * h / exposure)::BIGINT),
                   lambda k: exp(lgamma(rx + k) - lgamma(rx) + lgamma(bx + k) - lgamma(bx)
                                 - lgamma(cx + k) + lgamma(cx + 1) - lgamma(k + 1)
                                 + k * ln(h / (exposure + h)) + rx * ln(exposure / (exposure + h)))))), 3)) AS purchases,
           list_transform([30, 60, 90], lambda d: if(days_since_last_purchase >= 90, 1, round(greatest(0,
               1 - exp(-pow((customer_tenure_days + d) / weibull_lambda, weibull_rho))
                   / greatest(exp(-pow(customer_tenure_days / weibull_lambda, weibull_rho)), 1e-8)), 4))) AS risks,
           round_even(round(100 * greatest(1,
               CASE WHEN NOT is_repeat THEN 0.7 * average_order_value + 0.3 * population_avg_monetary
                    WHEN round(divisor, 12) <> 0 THEN spend_p * (spend_v + frequency * monetary_value) / divisor
               END), 8), 0) / 100 AS exp_avg_monetary
    FROM terms
)
SELECT *, round(alive, 4) AS p_alive,
       purchases[1] AS exp_purchases_30d, purchases[2] AS exp_purchases_90d,
       purchases[3] AS exp_purchases_180d, purchases[4] AS exp_purchases_365d,
       round(purchases[1] * exp_avg_monetary * pow(1.01, -30 / 60), 2) AS clv_expected_30d,
       round(purchases[2] * exp_avg_monetary * pow(1.01, -90 / 60), 2) AS clv_expected_90d,
       round(purchases[3] * exp_avg_monetary * pow(1.01, -180 / 60), 2) AS clv_expected_180d,
       round(purchases[4] * exp_avg_monetary * pow(1.01, -365 / 60), 2) AS clv_expected_365d,
       risks[1] AS inactivity_prob_30d, risks[2] AS inactivity_prob_60d, risks[3] AS inactivity_prob_90d
FROM forecasts
