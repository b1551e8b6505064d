-- uses: customer_features
SELECT customer_id,
       25 * (wire_out_30d > 5000)::INT AS wire_points,
       20 * (support_cases_30d > 2)::INT AS case_points,
       20 * (avg_sentiment < 0.4)::INT AS sentiment_points,
       15 * (error_count_30d > 5)::INT AS error_points,
       20 * (active_days_30d < 5)::INT AS idle_points,
       (wire_points + case_points + sentiment_points + error_points + idle_points) / 100
           AS churn_score
FROM customer_features
