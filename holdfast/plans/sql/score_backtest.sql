-- uses: scores
WITH levels AS (
    SELECT round(churn_score * 100)::INT AS points, count(*) AS customers,
           count(*) FILTER (churned) AS leavers
    FROM scores JOIN churn_labels USING (customer_id)
    GROUP BY 1
)
SELECT *,
       leavers / customers AS churn_rate,
       (SELECT sum(leavers) / sum(customers) FROM levels WHERE points >= cut.points)
           AS precision_at,
       (SELECT sum(leavers) FROM levels WHERE points >= cut.points)
           / (SELECT nullif(sum(leavers), 0) FROM levels) AS recall_at
FROM levels cut
