-- uses: base_records
SELECT table_name, key_name AS column_name, record ->> key_name AS key_value,
       count(*) AS row_count, count(DISTINCT record) AS variants
FROM (
    FROM base_records
    UNION ALL
    SELECT table_name, 'email', record FROM base_records WHERE table_name = 'bank_customers'
)
WHERE key_value IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
