SELECT case_id, cases.customer_id, open_timestamp,
       count(log_id) AS errors_24h,
       max(event_timestamp) AS last_error_at,
       first(error_code ORDER BY event_timestamp DESC, error_code) AS last_error_code
FROM (SELECT DISTINCT case_id, customer_id, open_timestamp FROM support_cases) cases
LEFT JOIN (SELECT DISTINCT * FROM app_logs WHERE error_code IS NOT NULL) errors
  ON errors.customer_id = cases.customer_id
 AND event_timestamp BETWEEN open_timestamp - INTERVAL 24 HOUR AND open_timestamp
GROUP BY 1, 2, 3
