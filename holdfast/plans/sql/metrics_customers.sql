-- uses: analyst_view
SELECT segment, risk_class, email_sent_7d,
       count(DISTINCT customer_id) AS customer_count,
       avg(churn_score) AS churn_score,
       avg(txn_count_30d) AS txn_count_30d,
       sum(total_spend_30d::DECIMAL(38, 2))::DOUBLE AS total_spend_30d,
       sum(wire_out_30d::DECIMAL(38, 2))::DOUBLE AS wire_out_30d,
       avg(error_count_30d) AS error_count_30d,
       avg(support_cases_30d) AS support_cases_30d,
       avg(avg_sentiment) AS avg_sentiment,
       avg(active_days_30d) AS active_days_30d
FROM analyst_view
GROUP BY segment, risk_class, email_sent_7d
