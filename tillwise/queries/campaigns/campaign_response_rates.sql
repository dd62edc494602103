-- uses: action_segments
SELECT coalesce(action_segment, 'Unassigned') AS action_segment, coalesce(channel, 'unknown') AS channel,
       count(*) AS contacts, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (responded IN (0, 1)) AS known_outcomes, count(*) FILTER (responded = 1) AS responders,
       responders / nullif(known_outcomes, 0) AS response_rate,
       coalesce(sum(try_cast(campaign_cost AS DECIMAL(28, 8))), 0)::DOUBLE AS total_cost
FROM (SELECT DISTINCT * FROM campaign_contacts) LEFT JOIN action_segments USING (customer_id)
GROUP BY 1, 2
