-- Each account with each of its holders, once.
SELECT DISTINCT account_id, customer_id FROM bank_accounts
