SELECT customer_id, max(created_at) AS last_contact_at
FROM interventions
WHERE created_at > TIMESTAMP '2024-01-24'
GROUP BY customer_id
