SELECT customer_id,
       count(DISTINCT case_id) AS support_cases_30d,
       coalesce(sum(round(sentiment_score * 100)) / (100 * count(sentiment_score)), 0.5)
           AS avg_sentiment
FROM (SELECT DISTINCT customer_id FROM support_cases)
LEFT JOIN (FROM support_cases WHERE open_timestamp >= TIMESTAMP '2024-01-01') USING (customer_id)
GROUP BY customer_id
