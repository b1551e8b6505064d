-- uses: parse_transactions
SELECT time_bucket(INTERVAL 5 MINUTE, posting_date) AS window_start, transaction_code,
       count(*) AS txn_count,
       sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount,
       max(amount) AS max_amount
FROM parse_transactions
GROUP BY 1, 2
