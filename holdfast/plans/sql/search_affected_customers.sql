-- uses: error_postings, scores
WITH asked AS (
    SELECT request_id, list(DISTINCT term) AS wanted
    FROM (SELECT request_id,
                 unnest(regexp_extract_all(lower(search_text), '[\p{L}\p{Nd}]+')) AS term
          FROM search_requests)
    WHERE term IN (SELECT term FROM error_postings)
    GROUP BY request_id
)
SELECT request_id, doc.customer_id, risk_class,
       count(*) OVER theirs AS hits,
       min(event_timestamp) OVER theirs AS first_hit_at,
       event_timestamp AS last_hit_at,
       log_id, doc.event_type, doc.device_os, doc.page_url, error_code
FROM asked
JOIN search_requests ask USING (request_id)
JOIN error_documents doc ON list_has_all(terms, wanted)
LEFT JOIN scores ON scores.customer_id = doc.customer_id
WHERE (ask.customer_id IS NULL OR ask.customer_id = doc.customer_id)
  AND (ask.event_type IS NULL OR ask.event_type = doc.event_type)
  AND (ask.device_os IS NULL OR ask.device_os = doc.device_os)
  AND (ask.page_url IS NULL OR ask.page_url = doc.page_url)
  AND (ask.not_before IS NULL OR ask.not_before <= event_timestamp)
  AND event_timestamp < TIMESTAMP '2024-01-31'
WINDOW theirs AS (PARTITION BY request_id, doc.customer_id)
QUALIFY row_number() OVER (
    PARTITION BY request_id, doc.customer_id
    ORDER BY event_timestamp DESC, log_id, doc.event_type, doc.device_os, doc.page_url, error_code
) = 1
