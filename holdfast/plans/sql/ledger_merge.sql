-- uses: parse_transactions
WITH winners AS (
    SELECT * EXCLUDE (msg_offset) FROM parse_transactions
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY transaction_ref)
), keyed AS (
    FROM transaction_ledger
    QUALIFY row_number() OVER (
        PARTITION BY transaction_ref
        ORDER BY posting_date DESC, account_id, transaction_code, amount, merchant_description,
                 merchant_category_code, channel_id) = 1
)
SELECT *,
       if(transaction_ref IN (SELECT transaction_ref FROM keyed), 'updated', 'inserted') AS outcome
FROM winners
UNION ALL
SELECT *, 'kept' FROM keyed ANTI JOIN winners USING (transaction_ref)
