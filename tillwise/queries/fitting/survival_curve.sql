-- uses: kaplan_meier
WITH points AS (SELECT k::INTEGER AS point_no, 1 + 364 * k / 99 AS timeline_days FROM range(100) AS numbers(k))
SELECT point_no, timeline_days,
       round_even(round(coalesce(survival, 1) * 10000, 9), 0) / 10000 AS kaplan_meier_survival,
       round(exp(-pow(timeline_days / weibull_lambda, weibull_rho)), 4) AS weibull_survival
FROM points ASOF LEFT JOIN kaplan_meier ON timeline_days >= duration_days,
     (SELECT * FROM stored_models ORDER BY model_id DESC LIMIT 1)
