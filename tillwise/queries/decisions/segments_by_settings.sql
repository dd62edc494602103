-- uses: segments_of_configured_bounds
SELECT settings_id, action_segment, count(*) AS customers,
       sum(clv_expected_90d::DECIMAL(18, 2))::DOUBLE AS total_clv_90d,
       count(*) FILTER (action_segment <> standard_segment) AS moved_in
FROM segments_of_configured_bounds
GROUP BY ALL
