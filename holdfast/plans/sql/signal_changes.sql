-- uses: scores, scores_after_feed
WITH readings AS (
    UNPIVOT (
        SELECT computed_at, customer_id, wire_out_30d AS wire, support_cases_30d::DOUBLE AS "case",
               avg_sentiment AS sentiment, error_count_30d::DOUBLE AS error,
               active_days_30d::DOUBLE AS idle
        FROM (FROM scores UNION ALL BY NAME FROM scores_after_feed)
    ) ON wire, "case", sentiment, error, idle INTO NAME signal VALUE reading
), earned AS (
    SELECT *, CASE signal WHEN 'wire' THEN 25 * (reading > 5000)::INT
                          WHEN 'case' THEN 20 * (reading > 2)::INT
                          WHEN 'sentiment' THEN 20 * (reading < 0.4)::INT
                          WHEN 'error' THEN 15 * (reading > 5)::INT
                          ELSE 20 * (reading < 5)::INT END AS points
    FROM readings
)
SELECT customer_id, signal, earlier.reading AS old_value, later.reading AS new_value,
       later.points - earlier.points AS points
FROM earned earlier JOIN earned later USING (customer_id, signal)
WHERE earlier.computed_at < later.computed_at AND earlier.points <> later.points
