-- uses: current_customers, scores
SELECT segment, risk_class,
       count(*) AS emails_sent, avg(interventions.churn_score) AS churn_score_at_intervention
FROM interventions
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN scores USING (customer_id)
GROUP BY segment, risk_class
