FROM bank_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY created_at DESC NULLS LAST, full_name, email, segment, join_date, risk_profile_score
) = 1
