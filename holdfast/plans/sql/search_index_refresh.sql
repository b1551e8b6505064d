-- uses: parse_app_logs
WITH all_documents AS (
    SELECT row_number() OVER () AS document_no, msg_offset IS NOT NULL AS added,
           regexp_extract_all(lower(error_code), '[\p{L}\p{Nd}]+') AS terms
    FROM (FROM app_logs UNION ALL BY NAME FROM parse_app_logs)
    WHERE error_code IS NOT NULL
)
SELECT term,
       count(DISTINCT document_no) AS doc_freq,
       count(DISTINCT document_no) FILTER (added) AS new_docs,
       count(*) AS occurrences,
       ln(1 + (any_value(corpus_size) - doc_freq + 0.5) / (doc_freq + 0.5)) AS idf
FROM (SELECT *, count(*) OVER () AS corpus_size, unnest(terms) AS term FROM all_documents)
GROUP BY term
