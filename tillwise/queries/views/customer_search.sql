-- uses: training_segments
SELECT search_no, customer_id, action_segment, country, clv_expected_90d
FROM training_segments, (VALUES (1), (2), (3), (4)) AS searches(search_no)
WHERE CASE search_no
          WHEN 1 THEN action_segment = 'High Value At Risk'
          WHEN 2 THEN country = 'Norvask'
          WHEN 3 THEN customer_id ILIKE '%tr-1%'
          WHEN 4 THEN action_segment = 'Dormant' AND country = 'Upper Albrenne' AND customer_id LIKE '%00%'
      END
