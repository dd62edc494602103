-- uses: customer_features
WITH population AS (
    SELECT count(*) AS n,
           list_transform(quantile_cont(days_since_last_purchase, [0, 0.2, 0.4, 0.6, 0.8, 1]),
                          lambda edge: round(edge, 8)) AS edges
    FROM customer_features
), ranked AS (
    SELECT customer_id, days_since_last_purchase AS silence, n, edges,
           [row_number() OVER (ORDER BY days_since_last_purchase, customer_id),
            row_number() OVER (ORDER BY frequency, customer_id),
            row_number() OVER (ORDER BY total_revenue, customer_id)] AS ranks
    FROM customer_features, population
), banded AS (
    SELECT *, list_transform(ranks, lambda k: if(n = 1, 3, greatest(1, ceil(5 * (k - 1) / (n - 1))))::INTEGER) AS bands
    FROM ranked
), scored AS (
    SELECT customer_id, bands[2] AS f, bands[3] AS m,
           if(list_unique(edges) = 6, 5 - len(list_filter(edges[2:5], lambda edge: edge < silence)), 6 - bands[1])::INTEGER AS r
    FROM banded
)
SELECT customer_id, r AS r_score, f AS f_score, m AS m_score, concat(r, f, m) AS rfm_composite,
       CASE WHEN least(r, f, m) >= 4 THEN 'Champions'
            WHEN least(r, f) >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 THEN 'Recent / New Customers'
            WHEN least(f, m) >= 3 THEN 'Can''t Lose Them'
            WHEN r <= 2 AND f >= 2 THEN 'At Risk'
            WHEN r = 3 THEN 'Promising / Potential'
            WHEN m >= 3 THEN 'Hibernating'
            ELSE 'Lost / Dormant' END AS rfm_segment
FROM scored
