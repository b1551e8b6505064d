-- uses: scores
SELECT customer_id, full_name, segment, email, churn_score, risk_class, computed_at
FROM bank_customers JOIN scores USING (customer_id)
