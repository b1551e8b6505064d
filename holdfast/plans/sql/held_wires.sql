-- uses: holders
-- Each outgoing wire once per holder of its account.
SELECT customer_id, posting_date, amount::DECIMAL(38, 2) AS amount
FROM transaction_ledger JOIN holders USING (account_id)
WHERE transaction_code = 'WIRE_OUT'
