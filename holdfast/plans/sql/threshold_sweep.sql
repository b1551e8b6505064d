-- uses: scores
WITH settings AS (
    SELECT *, unnest([60, 70, 80]) AS high_points
    FROM (SELECT *, unnest([3, 5, 7]) AS idle_days
          FROM (SELECT unnest([2500, 5000, 10000]) AS wire_limit))
), judged AS (
    SELECT settings.*,
           risk_class = 'HIGH' AS was_high,
           25 * (wire_out_30d > wire_limit)::INT + 20 * (active_days_30d < idle_days)::INT
               + case_points + sentiment_points + error_points >= high_points AS is_high
    FROM settings LEFT JOIN (scores JOIN risk_signals USING (customer_id)) ON true
)
SELECT wire_limit, idle_days, high_points,
       count(*) FILTER (is_high) AS high_customers,
       count(*) FILTER (is_high AND NOT was_high) AS gained,
       count(*) FILTER (was_high AND NOT is_high) AS lost
FROM judged
GROUP BY ALL
