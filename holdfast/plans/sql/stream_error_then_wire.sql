-- uses: parse_transactions, parse_app_logs, holders
SELECT wires.msg_offset, customer_id, transaction_ref, amount,
       count(*) AS error_count, max(event_timestamp) AS last_error_at
FROM parse_transactions wires
JOIN holders USING (account_id)
JOIN parse_app_logs USING (customer_id)
WHERE transaction_code = 'WIRE_OUT' AND error_code IS NOT NULL
  AND event_timestamp BETWEEN posting_date - INTERVAL 24 HOUR AND posting_date
GROUP BY 1, 2, 3, 4
