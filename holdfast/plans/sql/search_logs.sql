-- uses: scored_documents
SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id
           ORDER BY round(score, 6) DESC, event_timestamp DESC, log_id, error_code
       ))::INT AS hit_rank,
       log_id, event_timestamp, error_code, score
FROM scored_documents JOIN error_documents USING (document_no)
QUALIFY hit_rank <= 5
