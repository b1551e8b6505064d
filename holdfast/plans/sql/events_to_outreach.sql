-- uses: scores_after_feed
WITH recent AS (
    SELECT customer_id, max(created_at) AS email_sent_at FROM interventions
    WHERE created_at > TIMESTAMP '2024-01-27' GROUP BY customer_id
), chosen AS (
    SELECT customer_id, computed_at FROM scores_after_feed ANTI JOIN recent USING (customer_id)
    WHERE risk_class = 'HIGH' ORDER BY churn_score DESC, customer_id LIMIT 50
)
SELECT customer_id, full_name, segment, email, churn_score, risk_class, computed_at,
       scores_after_feed.* EXCLUDE (customer_id, churn_score, risk_class, computed_at),
       email_sent_at IS NOT NULL AS email_sent_7d,
       email_sent_at
FROM (FROM bank_customers UNION ALL BY NAME FROM parse_customers)
JOIN scores_after_feed USING (customer_id)
LEFT JOIN (FROM recent UNION ALL FROM chosen) USING (customer_id)
