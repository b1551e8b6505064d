SELECT 'bank_customers' AS table_name, count(*) AS row_count FROM bank_customers
UNION ALL SELECT 'bank_accounts', count(*) FROM bank_accounts
UNION ALL SELECT 'transaction_ledger', count(*) FROM transaction_ledger
UNION ALL SELECT 'app_logs', count(*) FROM app_logs
UNION ALL SELECT 'support_cases', count(*) FROM support_cases
UNION ALL SELECT 'interventions', count(*) FROM interventions
