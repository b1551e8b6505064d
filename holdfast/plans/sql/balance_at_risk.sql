-- uses: scores
WITH holdings AS (
    FROM bank_accounts
    QUALIFY row_number() OVER (
        PARTITION BY account_id, customer_id
        ORDER BY available_balance DESC NULLS LAST, product_code) = 1
)
SELECT risk_class, product_code,
       count(*) AS holdings,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(available_balance::DECIMAL(38, 2)), 0)::DOUBLE AS total_balance
FROM holdings JOIN scores USING (customer_id)
GROUP BY risk_class, product_code
