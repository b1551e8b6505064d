-- uses: customer_features, risk_signals
-- One row per customer with features, score and tier.
SELECT customer_features.*,
       churn_score,
       if(churn_score >= 0.7, 'HIGH', if(churn_score >= 0.4, 'MEDIUM', 'LOW')) AS risk_class
FROM customer_features JOIN risk_signals USING (customer_id)
