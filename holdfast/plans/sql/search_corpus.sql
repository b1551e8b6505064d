SELECT * REPLACE (strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%g') AS event_timestamp)
FROM app_logs
WHERE error_code IS NOT NULL
