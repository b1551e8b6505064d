-- Every row of the six base tables as JSON, with the name of its key column.
SELECT 'bank_customers' AS table_name, 'customer_id' AS key_name, to_json(t) AS record
FROM bank_customers t
UNION ALL SELECT 'bank_accounts', 'account_id', to_json(t) FROM bank_accounts t
UNION ALL SELECT 'transaction_ledger', 'transaction_ref', to_json(t) FROM transaction_ledger t
UNION ALL SELECT 'app_logs', 'log_id', to_json(t) FROM app_logs t
UNION ALL SELECT 'support_cases', 'case_id', to_json(t) FROM support_cases t
UNION ALL SELECT 'interventions', 'intervention_id', to_json(t) FROM interventions t
