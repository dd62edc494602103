-- uses: training_segments
SELECT customer_id, action_segment,
       CASE action_segment
           WHEN 'Champions / High Value Active' THEN printf(
               'Top-tier CLV (£%.2f) with active engagement (P_Alive=%.2f). Nurture brand advocacy.',
               clv_expected_90d, round_even(round(p_alive * 10000) / 100, 0) / 100)
           WHEN 'High Value At Risk' THEN printf(
               'High future value (£%.2f) at severe risk of lapse (Inactivity=%.1f%%). Urgent intervention required.',
               clv_expected_90d, round_even(round(risk * 10000) / 10, 0) / 10)
           WHEN 'Growing Customer' THEN printf(
               'Rising order cadence (frequency=%d) with healthy engagement. Promote larger basket sizes.', frequency)
           WHEN 'Loyal Mid Value' THEN
               'Consistent repeat order history. Expand category exploration across the product catalog.'
           WHEN 'New Customer' THEN printf(
               'Recent acquisition (Tenure=%dd). Establish repeat purchase cadence.',
               round_even(customer_tenure_days, 0)::BIGINT)
           WHEN 'Reactivation Candidate' THEN printf(
               'Substantial past revenue (£%.2f) now dormant. Salvageable customer relationship.', total_revenue)
           WHEN 'Low Value Active' THEN
               'Active engagement with modest spend. Maintain brand presence with near-zero marginal cost.'
           ELSE printf(
               'Low expected return (£%.2f) coupled with high dormancy. Paid acquisition or outreach is economically unviable.',
               clv_expected_90d)
       END AS nba_reason
FROM training_segments
