-- uses: training_segments
SELECT count(*) AS customers, max(low_clv) AS low_clv, max(high_clv) AS high_clv, max(median_revenue) AS median_revenue
FROM training_segments
