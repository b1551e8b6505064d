-- uses: churn_predictions, last_contact
SELECT churn_predictions.*,
       customer_features.* EXCLUDE (customer_id, computed_at),
       last_contact_at IS NOT NULL AS email_sent_7d,
       last_contact_at AS email_sent_at
FROM churn_predictions
JOIN customer_features USING (customer_id)
LEFT JOIN last_contact USING (customer_id)
