-- uses: parse_transactions, parse_app_logs, parse_customers, rejected_events
SELECT 'transaction_ledger' AS target, transaction_ref AS record_id, account_id AS parent_id,
       posting_date AS event_time, amount, NULL::VARCHAR AS reason
FROM parse_transactions
UNION ALL SELECT 'app_logs', log_id, customer_id, event_timestamp, NULL, NULL FROM parse_app_logs
UNION ALL SELECT 'bank_customers', customer_id, NULL, created_at, NULL, NULL FROM parse_customers
UNION ALL SELECT 'rejects', NULL, NULL, NULL, NULL, reason FROM rejected_events
