-- The columns that have a constraint or travel in a message, and what they may hold.
FROM (VALUES
    ('bank_customers', 'customer_id', 'text', 20, true),
    ('bank_customers', 'full_name', 'text', 100, true),
    ('bank_customers', 'email', 'text', 100, false),
    ('bank_customers', 'segment', 'text', 30, false),
    ('bank_customers', 'join_date', 'date', NULL, true),
    ('bank_customers', 'risk_profile_score', 'number', NULL, false),
    ('bank_accounts', 'account_id', 'text', 20, true),
    ('bank_accounts', 'customer_id', 'text', 20, true),
    ('bank_accounts', 'product_code', 'text', 10, false),
    ('bank_accounts', 'account_status', 'text', 10, false),
    ('transaction_ledger', 'transaction_ref', 'text', 20, true),
    ('transaction_ledger', 'account_id', 'text', 20, true),
    ('transaction_ledger', 'posting_date', 'time', NULL, true),
    ('transaction_ledger', 'transaction_code', 'text', 50, false),
    ('transaction_ledger', 'amount', 'number', NULL, true),
    ('transaction_ledger', 'merchant_description', 'text', 255, false),
    ('transaction_ledger', 'merchant_category_code', 'text', 10, false),
    ('transaction_ledger', 'channel_id', 'text', 20, false),
    ('app_logs', 'log_id', 'text', 20, true),
    ('app_logs', 'customer_id', 'text', 20, true),
    ('app_logs', 'event_type', 'text', 50, false),
    ('app_logs', 'event_timestamp', 'time', NULL, true),
    ('app_logs', 'device_os', 'text', 20, false),
    ('app_logs', 'page_url', 'text', 255, false),
    ('app_logs', 'error_code', 'text', 20, false),
    ('support_cases', 'case_id', 'text', 20, true),
    ('support_cases', 'customer_id', 'text', 20, true),
    ('support_cases', 'open_timestamp', 'time', NULL, true),
    ('support_cases', 'channel', 'text', 20, false),
    ('support_cases', 'category', 'text', 20, false),
    ('interventions', 'intervention_id', 'text', 36, true),
    ('interventions', 'customer_id', 'text', 20, true)
) declared(table_name, column_name, holds, longest, required)
