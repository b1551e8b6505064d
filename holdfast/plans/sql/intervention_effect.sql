-- uses: held_wires
WITH facts AS (
    SELECT customer_id, posting_date AS moment, amount FROM held_wires
    UNION ALL BY NAME
    SELECT customer_id, event_timestamp AS moment, event_timestamp::DATE AS app_day FROM app_logs
    UNION ALL BY NAME
    SELECT customer_id, open_timestamp AS moment, case_id FROM support_cases
)
SELECT intervention_id, interventions.customer_id,
       coalesce(sum(amount) FILTER (moment < created_at), 0)::DOUBLE AS wire_out_before,
       coalesce(sum(amount) FILTER (moment >= created_at), 0)::DOUBLE AS wire_out_after,
       count(DISTINCT app_day) FILTER (moment < created_at) AS active_days_before,
       count(DISTINCT app_day) FILTER (moment >= created_at) AS active_days_after,
       count(DISTINCT case_id) FILTER (moment < created_at) AS cases_before,
       count(DISTINCT case_id) FILTER (moment >= created_at) AS cases_after,
       created_at + INTERVAL 7 DAY <= TIMESTAMP '2024-01-31' AS week_complete
FROM interventions
LEFT JOIN facts ON facts.customer_id = interventions.customer_id
    AND moment >= created_at - INTERVAL 7 DAY AND moment < created_at + INTERVAL 7 DAY
WHERE created_at IS NOT NULL
GROUP BY intervention_id, interventions.customer_id, created_at
