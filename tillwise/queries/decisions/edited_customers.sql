-- The training customers with each one's latest accepted request in their place.
-- uses: completed_requests
SELECT *, TIMESTAMP '2010-12-09' AS as_of
FROM (SELECT * FROM completed_requests UNION ALL BY NAME SELECT *, 'none' AS status FROM customer_features)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY submitted_at DESC NULLS LAST, request_id DESC) = 1
