SELECT grain, date_trunc(grain, created_at)::TIMESTAMP AS period_start,
       count(*) AS emails_sent, avg(churn_score) AS churn_score_at_intervention
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM interventions)
GROUP BY 1, 2
