-- uses: analyst_view
SELECT full_name, segment, avg_sentiment, churn_score, support_cases_30d
FROM analyst_view
WHERE risk_class = 'HIGH' AND avg_sentiment < 0.4
ORDER BY avg_sentiment, customer_id, full_name, segment
LIMIT 100
