-- uses: current_customers, parse_customers
WITH winners AS (
    SELECT *, min(created_at) OVER (PARTITION BY customer_id) AS first_seen
    FROM parse_customers
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY customer_id)
)
SELECT winners.* EXCLUDE (msg_offset, created_at, first_seen),
       if(known.customer_id IS NULL, first_seen, known.created_at) AS created_at,
       if(known.customer_id IS NULL, 'inserted', 'updated') AS outcome
FROM winners LEFT JOIN current_customers known ON known.customer_id = winners.customer_id
UNION ALL
SELECT *, 'kept' FROM current_customers ANTI JOIN winners USING (customer_id)
