-- Each error log, numbered, with its terms.
SELECT *, row_number() OVER () AS document_no,
       regexp_extract_all(lower(error_code), '[\p{L}\p{Nd}]+') AS terms
FROM app_logs
WHERE error_code IS NOT NULL
