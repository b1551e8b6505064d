-- uses: held_wires
WITH days AS (
    SELECT score_day, customer_id, score_day - 30 AS since
    FROM (SELECT DATE '2024-01-01' + n::INT AS score_day FROM range(31) numbers(n))
    JOIN (SELECT customer_id, min(join_date) AS joined FROM bank_customers GROUP BY customer_id)
      ON joined <= score_day
), money AS (
    SELECT score_day, customer_id, sum(amount) AS wired
    FROM days JOIN held_wires USING (customer_id)
    WHERE posting_date >= since AND posting_date < score_day GROUP BY ALL
), app AS (
    SELECT score_day, customer_id, count(DISTINCT event_timestamp::DATE) AS days_seen,
           count(DISTINCT log_id) FILTER (error_code IS NOT NULL) AS errors
    FROM days JOIN app_logs USING (customer_id)
    WHERE event_timestamp >= since AND event_timestamp < score_day GROUP BY ALL
), support AS (
    SELECT score_day, customer_id, count(DISTINCT case_id) AS cases,
           sum(round(sentiment_score * 100)) / (100 * count(sentiment_score)) AS mood
    FROM days JOIN support_cases USING (customer_id)
    WHERE open_timestamp >= since AND open_timestamp < score_day GROUP BY ALL
)
SELECT score_day,
       customer_id,
       coalesce(wired, 0)::DOUBLE AS wire_out_30d,
       coalesce(cases, 0) AS support_cases_30d,
       coalesce(mood, 0.5) AS avg_sentiment,
       coalesce(errors, 0) AS error_count_30d,
       coalesce(days_seen, 0) AS active_days_30d,
       (25 * (wire_out_30d > 5000)::INT + 20 * (support_cases_30d > 2)::INT
           + 20 * (avg_sentiment < 0.4)::INT + 15 * (error_count_30d > 5)::INT
           + 20 * (active_days_30d < 5)::INT) / 100 AS churn_score,
       if(churn_score >= 0.7, 'HIGH', if(churn_score >= 0.4, 'MEDIUM', 'LOW')) AS risk_class
FROM days
LEFT JOIN money USING (score_day, customer_id)
LEFT JOIN app USING (score_day, customer_id)
LEFT JOIN support USING (score_day, customer_id)
