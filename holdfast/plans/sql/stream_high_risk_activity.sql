-- uses: parse_transactions, scores
SELECT msg_offset, customer_id, churn_score, transaction_ref, posting_date, transaction_code, amount
FROM parse_transactions JOIN holders USING (account_id) JOIN scores USING (customer_id)
WHERE risk_class = 'HIGH'
