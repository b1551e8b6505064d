-- uses: checked_messages
SELECT msg_offset,
       payload ->> 'customer_id' AS customer_id,
       payload ->> 'full_name' AS full_name,
       payload ->> 'email' AS email,
       payload ->> 'segment' AS segment,
       try_cast(payload ->> 'join_date' AS DATE) AS join_date,
       try_cast(payload ->> 'risk_profile_score' AS DOUBLE) AS risk_profile_score,
       received_at AS created_at
FROM checked_messages
WHERE kind = 'USER' AND reason IS NULL
