-- uses: next_best_action
SELECT nba_recommended_action, count(*) AS customers, sum(added)::DOUBLE AS incremental_value,
       sum(cost)::DOUBLE AS contact_cost, sum(added - cost)::DOUBLE AS net_value,
       (row_number() OVER (ORDER BY sum(added) DESC, nba_recommended_action))::INTEGER AS value_rank
FROM (
    SELECT *, nba_expected_incremental_value::DECIMAL(18, 2) AS added, nba_estimated_cost::DECIMAL(18, 6) AS cost
    FROM next_best_action
)
GROUP BY nba_recommended_action
