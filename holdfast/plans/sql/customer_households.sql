WITH RECURSIVE links AS (
    SELECT customer_id, 'account ' || account_id AS link
    FROM bank_accounts SEMI JOIN bank_customers USING (customer_id)
    UNION
    SELECT customer_id, 'email ' || lower(trim(email, ' '))
    FROM bank_customers WHERE lower(trim(email, ' ')) NOT IN ('', 'none@example.com')
), reached(customer_id, relative_id) AS (
    SELECT customer_id, customer_id FROM bank_customers
    UNION
    SELECT reached.customer_id, far.customer_id
    FROM reached JOIN links near ON near.customer_id = relative_id JOIN links far USING (link)
)
SELECT customer_id, min(relative_id) AS household_id, count(*) AS household_size
FROM reached
GROUP BY customer_id
