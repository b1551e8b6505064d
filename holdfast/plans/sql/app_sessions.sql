WITH marked AS (
    SELECT *, coalesce(event_timestamp > INTERVAL 30 MINUTE + lag(event_timestamp)
               OVER (PARTITION BY customer_id ORDER BY event_timestamp), true) AS opens
    FROM (SELECT DISTINCT * FROM app_logs)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS visit
    FROM marked
)
SELECT customer_id,
       min(event_timestamp) AS session_start,
       max(event_timestamp) AS session_end,
       count(*) AS event_count,
       count(error_code) AS error_count,
       first(error_code IS NOT NULL ORDER BY event_timestamp DESC, error_code) AS ended_in_error
FROM numbered
GROUP BY customer_id, visit
