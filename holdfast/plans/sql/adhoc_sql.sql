-- uses: analyst_view
SELECT full_name, segment, churn_score, risk_class, wire_out_30d, avg_sentiment, total_spend_30d
FROM analyst_view
WHERE risk_class = 'HIGH'
ORDER BY churn_score DESC, customer_id, full_name, segment
LIMIT 5
