SELECT intervention_id, customer_id, created_at,
       lag(intervention_id) OVER in_order AS previous_id,
       lag(created_at) OVER in_order AS previous_at
FROM interventions
WHERE created_at IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_at, intervention_id)
QUALIFY created_at < previous_at + INTERVAL 7 DAY
