-- uses: churn_predictions
SELECT risk_class, count(*) AS n FROM churn_predictions GROUP BY risk_class
