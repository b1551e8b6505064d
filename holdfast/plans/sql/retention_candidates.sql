-- uses: scores, last_contact
SELECT customer_id, churn_score,
       (SELECT max(created_at) FROM interventions WHERE customer_id = scores.customer_id)
           AS last_contact_at
FROM scores
WHERE risk_class = 'HIGH' AND customer_id NOT IN (SELECT customer_id FROM last_contact)
