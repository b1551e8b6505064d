-- uses: checked_messages
SELECT msg_offset,
       payload ->> 'transaction_ref' AS transaction_ref,
       payload ->> 'account_id' AS account_id,
       try_cast(payload ->> 'posting_date' AS TIMESTAMP) AS posting_date,
       left(coalesce(payload ->> 'transaction_code', ''), 50) AS transaction_code,
       try_cast(payload ->> 'amount' AS DOUBLE) AS amount,
       left(coalesce(payload ->> 'merchant_description', ''), 255) AS merchant_description,
       left(coalesce(payload ->> 'merchant_category_code', ''), 10) AS merchant_category_code,
       left(coalesce(payload ->> 'channel_id', ''), 20) AS channel_id
FROM checked_messages
WHERE kind = 'TXN' AND reason IS NULL
