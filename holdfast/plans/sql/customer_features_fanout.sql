-- uses: customer_features
WITH joined AS (
    SELECT customer_id,
           sum(amount::DECIMAL(38, 2)) AS spend,
           sum(amount::DECIMAL(38, 2)) FILTER (transaction_code = 'WIRE_OUT') AS wired
    FROM bank_customers
    JOIN bank_accounts USING (customer_id)
    JOIN transaction_ledger USING (account_id)
    WHERE posting_date >= TIMESTAMP '2024-01-01'
    GROUP BY customer_id
), logs AS (
    SELECT customer_id, count(*) AS n FROM app_logs
    WHERE event_timestamp >= TIMESTAMP '2024-01-01' GROUP BY customer_id
), cases AS (
    SELECT customer_id, count(*) AS n FROM support_cases
    WHERE open_timestamp >= TIMESTAMP '2024-01-01' GROUP BY customer_id
)
SELECT customer_features.* REPLACE (
    coalesce(spend * coalesce(logs.n, 1) * coalesce(cases.n, 1), 0)::DOUBLE AS total_spend_30d,
    coalesce(wired * coalesce(logs.n, 1) * coalesce(cases.n, 1), 0)::DOUBLE AS wire_out_30d)
FROM customer_features
LEFT JOIN joined USING (customer_id)
LEFT JOIN logs USING (customer_id)
LEFT JOIN cases USING (customer_id)
