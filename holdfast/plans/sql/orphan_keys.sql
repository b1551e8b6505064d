SELECT table_name, customer_id AS key_value, count(*) AS row_count
FROM (
    SELECT 'bank_accounts' AS table_name, customer_id FROM bank_accounts
    UNION ALL SELECT 'app_logs', customer_id FROM app_logs
    UNION ALL SELECT 'support_cases', customer_id FROM support_cases
    UNION ALL SELECT 'interventions', customer_id FROM interventions
)
WHERE customer_id NOT IN (SELECT customer_id FROM bank_customers)
GROUP BY 1, 2
UNION ALL
SELECT 'transaction_ledger', account_id, count(*)
FROM transaction_ledger
WHERE account_id NOT IN (SELECT account_id FROM bank_accounts)
GROUP BY 2
