-- uses: churn_predictions
SELECT count(*) AS total,
       sum((risk_class = 'HIGH')::INT)::BIGINT AS high,
       sum((risk_class = 'MEDIUM')::INT)::BIGINT AS medium,
       sum((risk_class = 'LOW')::INT)::BIGINT AS low,
       round(sum(round(churn_score * 1000)) / count(*)) / 1000 AS avg_score
FROM churn_predictions
