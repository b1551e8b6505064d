-- uses: envelopes, declared_columns
-- Each message with the first reason, if any, why it cannot be stored.
WITH fields AS (
    SELECT msg_offset, kind, holds, longest, required,
           payload ->> column_name AS content, json_type(payload, column_name) AS shape
    FROM envelopes JOIN declared_columns ON table_name = CASE kind
        WHEN 'TXN' THEN 'transaction_ledger' WHEN 'LOG' THEN 'app_logs' ELSE 'bank_customers' END
    WHERE reason IS NULL
), faults AS (
    SELECT msg_offset, CASE
        WHEN bool_or(required AND content IS NULL) THEN 'missing_required'
        WHEN bool_or(content IS NOT NULL AND CASE holds
            WHEN 'text' THEN shape IN ('OBJECT', 'ARRAY')
            WHEN 'number' THEN NOT coalesce(isfinite(try_cast(content AS DOUBLE)), false)
            WHEN 'date' THEN try_cast(content AS DATE) IS NULL
                OR NOT regexp_full_match(content, '\d{4}-\d\d-\d\d')
            ELSE try_cast(content AS TIMESTAMP) IS NULL OR NOT regexp_full_match(
                content, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            END) THEN 'bad_value'
        WHEN bool_or(length(content) > longest AND (required OR kind <> 'TXN')) THEN 'too_long'
        END AS fault
    FROM fields
    GROUP BY msg_offset
)
SELECT envelopes.* REPLACE (coalesce(reason, fault) AS reason)
FROM envelopes LEFT JOIN faults USING (msg_offset)
