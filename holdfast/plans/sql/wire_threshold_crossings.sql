-- uses: held_wires
WITH totals AS (
    SELECT customer_id, posting_date, sum(amount) AS sent,
           sum(sum(amount)) OVER (
               PARTITION BY customer_id ORDER BY posting_date RANGE INTERVAL 30 DAY PRECEDING
           ) AS total
    FROM held_wires SEMI JOIN bank_customers USING (customer_id)
    GROUP BY customer_id, posting_date
)
SELECT customer_id, posting_date AS crossed_at, (total - sent)::DOUBLE AS total_before,
       total::DOUBLE AS wire_total
FROM totals
WHERE total > 5000 AND total - sent <= 5000
