-- uses: error_postings
SELECT term, log_id, term_count, doc_length, doc_freq
FROM error_postings JOIN error_documents USING (document_no)
