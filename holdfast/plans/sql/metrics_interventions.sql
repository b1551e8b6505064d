SELECT customer_id, count(*) AS emails_sent, avg(churn_score) AS churn_score_at_intervention
FROM interventions
GROUP BY customer_id
