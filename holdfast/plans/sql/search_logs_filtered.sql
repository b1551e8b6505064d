-- uses: scored_documents
SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id
           ORDER BY round(score, 6) DESC, event_timestamp DESC, log_id, error_code
       ))::INT AS hit_rank,
       log_id, event_timestamp, error_code, score
FROM scored_documents
JOIN error_documents doc USING (document_no)
JOIN search_requests ask USING (request_id)
WHERE (ask.customer_id IS NULL OR ask.customer_id = doc.customer_id)
  AND (ask.event_type IS NULL OR ask.event_type = doc.event_type)
  AND (ask.device_os IS NULL OR ask.device_os = doc.device_os)
  AND (ask.page_url IS NULL OR ask.page_url = doc.page_url)
  AND (ask.not_before IS NULL OR ask.not_before <= doc.event_timestamp)
QUALIFY hit_rank <= 10
