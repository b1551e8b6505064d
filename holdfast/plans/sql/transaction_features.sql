-- uses: holders
SELECT customer_id,
       count(DISTINCT transaction_ref) AS txn_count_30d,
       coalesce(sum(amount::DECIMAL(38, 2)), 0)::DOUBLE AS total_spend_30d,
       sum(if(transaction_code = 'WIRE_OUT', amount, 0)::DECIMAL(38, 2))::DOUBLE AS wire_out_30d
FROM holders
LEFT JOIN (FROM transaction_ledger WHERE posting_date >= TIMESTAMP '2024-01-01') USING (account_id)
GROUP BY customer_id
