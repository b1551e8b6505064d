-- uses: scores, scores_after_feed
SELECT customer_id, earlier.churn_score AS old_score, earlier.risk_class AS old_class,
       later.churn_score AS new_score
FROM scores_after_feed later LEFT JOIN scores earlier USING (customer_id)
WHERE later.risk_class = 'HIGH' AND earlier.risk_class IS DISTINCT FROM 'HIGH'
