-- uses: parse_transactions, customer_features
WITH running AS (
    SELECT customer_id, msg_offset, transaction_ref, amount,
           wire_out_30d::DECIMAL(38, 2) + sum(amount::DECIMAL(38, 2))
               OVER (PARTITION BY customer_id ORDER BY msg_offset) AS total
    FROM parse_transactions
    JOIN holders USING (account_id)
    JOIN customer_features USING (customer_id)
    WHERE transaction_code = 'WIRE_OUT' AND posting_date >= TIMESTAMP '2024-01-01'
)
SELECT customer_id, msg_offset, transaction_ref, amount, total::DOUBLE AS wire_total
FROM running
WHERE total > 5000 AND total - amount::DECIMAL(38, 2) <= 5000
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY customer_id)
