-- uses: churn_predictions
SELECT full_name, segment, churn_score, risk_class, computed_at
FROM churn_predictions
WHERE risk_class = 'HIGH'
ORDER BY churn_score DESC, customer_id, full_name, segment
LIMIT 100
