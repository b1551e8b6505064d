-- uses: checked_messages
WITH numbered AS (
    SELECT kind, time_bucket(INTERVAL 5 SECOND, received_at) AS slot_start,
           row_number() OVER (PARTITION BY slot_start ORDER BY msg_offset) AS place
    FROM checked_messages
    WHERE reason IS NULL
)
SELECT slot_start, ceil(place / 500)::INT AS flush_no,
       count(*) FILTER (kind = 'TXN') AS txn_rows,
       count(*) FILTER (kind = 'LOG') AS log_rows,
       count(*) FILTER (kind = 'USER') AS user_rows,
       (sum(count(*)) OVER (ORDER BY slot_start, flush_no))::BIGINT AS running_total
FROM numbered
GROUP BY 1, 2
