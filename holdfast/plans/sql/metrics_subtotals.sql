-- uses: analyst_view
SELECT grouping(segment, risk_class, email_sent_7d)::INT AS rolled_up,
       segment, risk_class, email_sent_7d,
       count(DISTINCT customer_id) AS customer_count,
       avg(churn_score) AS churn_score,
       sum(total_spend_30d::DECIMAL(38, 2))::DOUBLE AS total_spend_30d,
       sum(wire_out_30d::DECIMAL(38, 2))::DOUBLE AS wire_out_30d
FROM analyst_view
GROUP BY CUBE (segment, risk_class, email_sent_7d)
HAVING count(*) > 0
