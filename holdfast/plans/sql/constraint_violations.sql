-- uses: base_records, declared_columns
SELECT table_name, record ->> key_name AS record_id, column_name,
       if((record ->> column_name) IS NULL, 'missing_required', 'too_long') AS "rule",
       length(record ->> column_name)::INT AS actual_length
FROM base_records JOIN declared_columns USING (table_name)
WHERE (required AND actual_length IS NULL) OR actual_length > longest
