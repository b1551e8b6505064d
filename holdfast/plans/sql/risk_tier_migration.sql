-- uses: score_history
SELECT today.score_day,
       coalesce(yesterday.risk_class, 'NEW') AS from_class,
       today.risk_class AS to_class,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY today.score_day, from_class) AS "share"
FROM score_history today
LEFT JOIN score_history yesterday
  ON yesterday.customer_id = today.customer_id AND yesterday.score_day = today.score_day - 1
WHERE today.score_day > DATE '2024-01-01'
GROUP BY 1, 2, 3
