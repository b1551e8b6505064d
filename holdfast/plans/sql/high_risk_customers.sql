-- uses: analyst_view
SELECT full_name, segment, churn_score, email_sent_7d
FROM analyst_view
WHERE risk_class = 'HIGH'
ORDER BY churn_score DESC, customer_id, full_name, segment
LIMIT 100
