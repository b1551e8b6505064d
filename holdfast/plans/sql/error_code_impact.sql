-- uses: scores
SELECT error_code, device_os,
       count(DISTINCT log_id) AS errors,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (risk_class = 'HIGH') AS high_customers,
       high_customers / customers AS high_share
FROM app_logs LEFT JOIN scores USING (customer_id)
WHERE error_code IS NOT NULL AND event_timestamp >= TIMESTAMP '2024-01-01'
GROUP BY error_code, device_os
