-- uses: clean_transactions
WITH campaigns AS (
    SELECT DISTINCT campaign_id, campaign_date, campaign_date::TIMESTAMP AS began FROM campaign_contacts
), members AS (
    SELECT campaign_id, campaign_date, customer_id,
           sum(revenue::DECIMAL(28, 4)) FILTER (transaction_date > began - INTERVAL 90 DAY AND transaction_date <= began) AS earlier,
           sum(revenue::DECIMAL(28, 4)) FILTER (transaction_date > began AND transaction_date <= began + INTERVAL 90 DAY) AS later
    FROM campaigns, clean_transactions
    GROUP BY campaign_id, campaign_date, began, customer_id
    HAVING min(transaction_date) <= began
), marked AS (
    SELECT *, (campaign_id, campaign_date, customer_id) IN (SELECT (campaign_id, campaign_date, customer_id) FROM campaign_contacts)
                  AS contacted
    FROM members
)
SELECT campaign_id, campaign_date, contacted, count(customer_id) AS customers, count(later) AS buyers_after,
       coalesce(sum(earlier), 0)::DOUBLE AS revenue_before, coalesce(sum(later), 0)::DOUBLE AS revenue_after,
       (coalesce(sum(later), 0) - coalesce(sum(earlier), 0))::DOUBLE / nullif(count(customer_id), 0) AS change_per_customer,
       coalesce((SELECT max(transaction_date) FROM clean_transactions) >= began + INTERVAL 90 DAY, false) AS window_complete
FROM (SELECT *, unnest([true, false]) AS contacted FROM campaigns)
LEFT JOIN marked USING (campaign_id, campaign_date, contacted)
GROUP BY campaign_id, campaign_date, began, contacted
