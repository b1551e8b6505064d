-- uses: parse_app_logs
SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(back) AS window_start,
       device_os,
       count(*) AS log_count,
       count(error_code) AS error_count,
       count(error_code) / count(*) AS error_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM parse_app_logs)
GROUP BY 1, 2
