FROM app_logs
WHERE error_code IS NOT NULL
ORDER BY event_timestamp DESC, COLUMNS(*)
LIMIT 20
