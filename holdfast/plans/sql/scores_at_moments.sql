-- uses: holders, parse_transactions, parse_app_logs, parse_customers
-- Features, score and tier of every customer at several times. Only the last time sees the feed.
WITH moments(computed_at, with_feed) AS (
    VALUES (TIMESTAMP '2024-01-31 00:00:00', false), (TIMESTAMP '2024-01-31 00:05:00', false),
           (TIMESTAMP '2024-02-07 00:00:00', false), (TIMESTAMP '2024-02-03 00:00:00', true)
), people AS (
    SELECT DISTINCT computed_at, customer_id
    FROM moments JOIN (FROM bank_customers UNION ALL BY NAME FROM parse_customers)
      ON with_feed OR msg_offset IS NULL
), money AS (
    SELECT computed_at, customer_id, count(DISTINCT transaction_ref) AS refs,
           sum(amount::DECIMAL(38, 2)) AS spend,
           sum(amount::DECIMAL(38, 2)) FILTER (transaction_code = 'WIRE_OUT') AS wired
    FROM moments JOIN (FROM transaction_ledger UNION ALL BY NAME FROM parse_transactions)
      ON posting_date >= computed_at - INTERVAL 30 DAY AND (with_feed OR msg_offset IS NULL)
    JOIN holders USING (account_id)
    GROUP BY ALL
), app AS (
    SELECT computed_at, customer_id, count(DISTINCT event_timestamp::DATE) AS days_seen,
           count(DISTINCT log_id) FILTER (error_code IS NOT NULL) AS errors
    FROM moments JOIN (FROM app_logs UNION ALL BY NAME FROM parse_app_logs)
      ON event_timestamp >= computed_at - INTERVAL 30 DAY AND (with_feed OR msg_offset IS NULL)
    GROUP BY ALL
), support AS (
    SELECT computed_at, customer_id, count(DISTINCT case_id) AS cases,
           sum(round(sentiment_score * 100)) / (100 * count(sentiment_score)) AS mood
    FROM moments JOIN support_cases ON open_timestamp >= computed_at - INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT computed_at,
       customer_id,
       coalesce(refs, 0) AS txn_count_30d,
       coalesce(spend, 0)::DOUBLE AS total_spend_30d,
       coalesce(wired, 0)::DOUBLE AS wire_out_30d,
       coalesce(errors, 0) AS error_count_30d,
       coalesce(cases, 0) AS support_cases_30d,
       coalesce(mood, 0.5) AS avg_sentiment,
       coalesce(days_seen, 0) AS active_days_30d,
       (25 * (wire_out_30d > 5000)::INT + 20 * (support_cases_30d > 2)::INT
           + 20 * (avg_sentiment < 0.4)::INT + 15 * (error_count_30d > 5)::INT
           + 20 * (active_days_30d < 5)::INT) / 100 AS churn_score,
       if(churn_score >= 0.7, 'HIGH', if(churn_score >= 0.4, 'MEDIUM', 'LOW')) AS risk_class
FROM people
LEFT JOIN money USING (computed_at, customer_id)
LEFT JOIN app USING (computed_at, customer_id)
LEFT JOIN support USING (computed_at, customer_id)
