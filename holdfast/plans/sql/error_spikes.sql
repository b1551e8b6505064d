WITH hourly AS (
    SELECT error_code, date_trunc('hour', event_timestamp) AS hour_start,
           count(DISTINCT customer_id) AS customers
    FROM app_logs
    WHERE error_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT present.error_code, present.hour_start, present.customers,
       coalesce(sum(past.customers), 0) / 24 AS baseline,
       present.customers >= 3 AND 6 * present.customers > coalesce(sum(past.customers), 0)
           AS is_spike
FROM hourly present
LEFT JOIN hourly past ON past.error_code = present.error_code
    AND past.hour_start >= present.hour_start - INTERVAL 24 HOUR
    AND past.hour_start < present.hour_start
GROUP BY 1, 2, 3
