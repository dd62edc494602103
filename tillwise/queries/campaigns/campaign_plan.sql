-- uses: action_segments, campaign_audience
WITH audiences AS (
    SELECT scenario_id, count(*) AS members, sum((clv_expected_90d * 100)::BIGINT) AS pence
    FROM campaign_audience GROUP BY ALL
), costed AS (
    SELECT scenario_id, target_segment, coalesce(members, 0) AS targeted, coalesce(pence / members, 0) AS mean_pence,
           round_even((targeted * if(isfinite(base_response_rate), base_response_rate, 0.12)::DECIMAL(18, 8))::DOUBLE, 0)::BIGINT
               AS responders,
           responders * if(isfinite(avg_incremental_aov), avg_incremental_aov, 45)::DECIMAL(18, 4) AS gross,
           targeted * coalesce(cost_per_contact, 0.05)::DECIMAL(18, 6) AS contacts,
           gross * if(isfinite(discount_pct), discount_pct, 0.10)::DECIMAL(10, 4) AS discounts,
           if(isfinite(fixed_creative_cost), fixed_creative_cost, 250)::DECIMAL(18, 4) + contacts + discounts AS total
    FROM campaign_scenarios AS s
    LEFT JOIN audiences USING (scenario_id)
    LEFT JOIN channel_costs AS c ON c.channel = coalesce(s.channel, 'email')
)
SELECT scenario_id,
       (SELECT count(*) FROM action_segments WHERE action_segment = target_segment) AS available_customers,
       targeted AS targeted_customers,
       round_even(mean_pence, 0) / 100 AS avg_target_customer_clv,
       responders AS expected_responders,
       round_even((100 * gross)::DOUBLE, 0) / 100 AS gross_revenue,
       round_even((100 * contacts)::DOUBLE, 0) / 100 AS channel_cost,
       round_even((100 * discounts)::DOUBLE, 0) / 100 AS discount_cost,
       round_even((100 * total)::DOUBLE, 0) / 100 AS total_cost,
       round_even((100 * (gross - total))::DOUBLE, 0) / 100 AS net_value,
       round_even(round((10000 * (gross - total))::DOUBLE / greatest(total, 1)::DOUBLE, 9), 0) / 100 AS roi_percent
FROM costed
