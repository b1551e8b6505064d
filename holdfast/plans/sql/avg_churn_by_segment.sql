-- uses: analyst_view
SELECT segment,
       round(sum(round(churn_score * 1000)) / count(*)) / 1000 AS avg_churn_score,
       count(*) AS customer_count
FROM analyst_view
GROUP BY segment
ORDER BY avg_churn_score DESC, segment
