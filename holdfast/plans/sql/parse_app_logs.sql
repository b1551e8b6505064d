-- uses: checked_messages
SELECT msg_offset,
       payload ->> 'log_id' AS log_id,
       payload ->> 'customer_id' AS customer_id,
       payload ->> 'event_type' AS event_type,
       try_cast(payload ->> 'event_timestamp' AS TIMESTAMP) AS event_timestamp,
       payload ->> 'device_os' AS device_os,
       payload ->> 'page_url' AS page_url,
       payload ->> 'error_code' AS error_code
FROM checked_messages
WHERE kind = 'LOG' AND reason IS NULL
