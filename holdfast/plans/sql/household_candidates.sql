-- uses: scores, last_contact, customer_households
SELECT household_id, customer_id, churn_score, household_size,
       count(*) OVER (PARTITION BY household_id) AS high_members
FROM scores JOIN customer_households USING (customer_id)
WHERE risk_class = 'HIGH' AND household_id NOT IN (
    SELECT household_id FROM last_contact JOIN customer_households USING (customer_id)
)
QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY churn_score DESC, customer_id) = 1
