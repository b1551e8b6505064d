-- uses: churn_predictions
SELECT segment, avg(churn_score) AS score FROM churn_predictions GROUP BY segment
