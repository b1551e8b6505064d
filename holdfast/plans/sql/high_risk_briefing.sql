-- uses: scores, held_wires
WITH wires AS (
    SELECT DISTINCT ON (customer_id) customer_id, posting_date AS last_wire_at,
           amount::DOUBLE AS last_wire_amount
    FROM held_wires WHERE posting_date <= TIMESTAMP '2024-01-31'
    ORDER BY posting_date DESC, amount DESC
), errors AS (
    SELECT DISTINCT ON (customer_id) customer_id, event_timestamp AS last_error_at,
           error_code AS last_error_code
    FROM app_logs WHERE error_code IS NOT NULL AND event_timestamp <= TIMESTAMP '2024-01-31'
    ORDER BY event_timestamp DESC, error_code
), cases AS (
    SELECT DISTINCT ON (customer_id) customer_id, open_timestamp AS last_case_at,
           category AS last_case_category
    FROM support_cases WHERE open_timestamp <= TIMESTAMP '2024-01-31'
    ORDER BY open_timestamp DESC, category
)
FROM (SELECT customer_id, churn_score FROM scores WHERE risk_class = 'HIGH')
LEFT JOIN wires USING (customer_id)
LEFT JOIN errors USING (customer_id)
LEFT JOIN cases USING (customer_id)
