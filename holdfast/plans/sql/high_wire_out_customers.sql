-- uses: analyst_view
SELECT full_name, segment, wire_out_30d, churn_score, risk_class
FROM analyst_view
ORDER BY wire_out_30d DESC, customer_id, full_name, segment
LIMIT 50
