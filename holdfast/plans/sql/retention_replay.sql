-- uses: score_history
WITH RECURSIVE high AS (
    FROM score_history WHERE risk_class = 'HIGH'
), contacts AS (
    SELECT customer_id, min(score_day) AS score_day, 1 AS contact_no FROM high GROUP BY customer_id
    UNION ALL
    SELECT customer_id, min(high.score_day), contact_no + 1
    FROM contacts JOIN high USING (customer_id)
    WHERE high.score_day >= contacts.score_day + 7
    GROUP BY customer_id, contact_no
)
SELECT score_day, customer_id, churn_score, contact_no
FROM contacts JOIN high USING (customer_id, score_day)
