-- uses: score_history
WITH spells AS (
    SELECT customer_id, min(score_day) AS first_day, max(score_day) AS last_day,
           max(churn_score) AS peak_score
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score_day)::INT AS nth
          FROM score_history WHERE risk_class = 'HIGH')
    GROUP BY customer_id, score_day - nth
), paired AS (
    SELECT spells.*, risk_class AS next_class, created_at,
           created_at >= first_day AND created_at < last_day + 1 AS inside
    FROM spells
    LEFT JOIN score_history day ON day.customer_id = spells.customer_id AND score_day = last_day + 1
    LEFT JOIN interventions contact ON contact.customer_id = spells.customer_id
)
SELECT customer_id, first_day, last_day, peak_score, next_class,
       count(*) FILTER (inside) AS contacts,
       date_diff('microsecond', first_day::TIMESTAMP, min(created_at) FILTER (inside)) / 3.6e9
           AS wait_hours,
       CASE WHEN contacts > 0 THEN 'contacted'
            WHEN bool_or(created_at > first_day - 7 AND created_at < first_day) THEN 'cooldown'
            ELSE 'missed' END AS status
FROM paired
GROUP BY customer_id, first_day, last_day, peak_score, next_class
