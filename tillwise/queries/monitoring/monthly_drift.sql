-- uses: stability_of_monthly_shares
SELECT snapshot_date, feature, target_customers, (target_customers - sum(inside))::BIGINT AS outside_edges, psi, status
FROM monthly_shares JOIN stability_of_monthly_shares USING (snapshot_date, feature)
GROUP BY snapshot_date, feature, target_customers, psi, status
