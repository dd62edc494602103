-- uses: stability_of_monitored_shares
SELECT feature, psi, status, (row_number() OVER (ORDER BY psi DESC, feature))::INTEGER AS drift_rank
FROM stability_of_monitored_shares
