SELECT customer_id,
       count(DISTINCT log_id) FILTER (error_code IS NOT NULL) AS error_count_30d,
       count(DISTINCT event_timestamp::DATE) AS active_days_30d
FROM (SELECT DISTINCT customer_id FROM app_logs)
LEFT JOIN (FROM app_logs WHERE event_timestamp >= TIMESTAMP '2024-01-01') USING (customer_id)
GROUP BY customer_id
