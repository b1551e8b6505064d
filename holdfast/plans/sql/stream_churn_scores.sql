-- uses: scores_after_feed
SELECT customer_id, wire_out_30d, support_cases_30d, avg_sentiment, error_count_30d,
       active_days_30d, churn_score, risk_class
FROM scores_after_feed
