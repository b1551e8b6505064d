-- uses: retention_candidates
SELECT customer_id, churn_score
FROM retention_candidates
ORDER BY churn_score DESC, customer_id
LIMIT 50
