-- uses: scores, customer_features_fanout
SELECT customer_id,
       (25 * (legacy.wire_out_30d > 5000)::INT
           + case_points + sentiment_points + error_points + idle_points) / 100 AS legacy_score,
       if(legacy_score >= 0.7, 'HIGH', if(legacy_score >= 0.4, 'MEDIUM', 'LOW')) AS legacy_class,
       scores.churn_score,
       risk_class,
       legacy_class <> risk_class AS tier_differs
FROM scores
JOIN risk_signals USING (customer_id)
JOIN customer_features_fanout legacy USING (customer_id)
