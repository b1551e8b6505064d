-- uses: parse_customers
WITH registrations AS (
    SELECT *, (full_name, email, segment, join_date, risk_profile_score) AS profile
    FROM (FROM bank_customers UNION ALL BY NAME SELECT * EXCLUDE (msg_offset) FROM parse_customers)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, created_at
        ORDER BY full_name, email, segment, join_date, risk_profile_score
    ) = 1
), changes AS (
    FROM registrations
    QUALIFY profile IS DISTINCT FROM
        lag(profile) OVER (PARTITION BY customer_id ORDER BY created_at NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_order)::INT AS version_no,
       full_name, email, segment, join_date, risk_profile_score,
       created_at AS valid_from, lead(created_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_at NULLS FIRST)
