-- uses: parse_transactions, parse_app_logs
WITH delays AS (
    SELECT route, epoch_us(received_at) - epoch_us(happened_at) AS micros
    FROM (
        SELECT msg_offset, 'TXN' AS route, posting_date AS happened_at FROM parse_transactions
        UNION ALL SELECT msg_offset, 'LOG', event_timestamp FROM parse_app_logs
    ) JOIN topic_messages USING (msg_offset)
)
SELECT route,
       CASE WHEN micros < 0 THEN 'early'
            WHEN micros < 300e6 THEN 'within 5 minutes'
            WHEN micros < 3600e6 THEN 'within an hour'
            WHEN micros < 86400e6 THEN 'within a day'
            WHEN micros < 30 * 86400e6 THEN 'within 30 days'
            ELSE 'later' END AS lateness,
       count(*) AS messages,
       max(micros) / 1e6 AS longest_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY route) AS share
FROM delays
GROUP BY 1, 2
