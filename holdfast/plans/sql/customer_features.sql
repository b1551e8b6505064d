-- uses: transaction_features, activity_features, support_features
SELECT customer_id,
       coalesce(txn_count_30d, 0) AS txn_count_30d,
       coalesce(total_spend_30d, 0) AS total_spend_30d,
       coalesce(wire_out_30d, 0) AS wire_out_30d,
       coalesce(error_count_30d, 0) AS error_count_30d,
       coalesce(support_cases_30d, 0) AS support_cases_30d,
       coalesce(avg_sentiment, 0.5) AS avg_sentiment,
       coalesce(active_days_30d, 0) AS active_days_30d,
       TIMESTAMP '2024-01-31' AS computed_at
FROM (SELECT DISTINCT customer_id FROM bank_customers)
LEFT JOIN transaction_features USING (customer_id)
LEFT JOIN activity_features USING (customer_id)
LEFT JOIN support_features USING (customer_id)
