-- uses: error_postings
-- The BM25 score of every document for every request with which it shares a term.
WITH asked AS (
    SELECT DISTINCT request_id,
           unnest(regexp_extract_all(lower(search_text), '[\p{L}\p{Nd}]+')) AS term
    FROM search_requests
)
SELECT request_id, document_no,
       sum(ln(1 + ((SELECT count(*) FROM error_documents) - doc_freq + 0.5) / (doc_freq + 0.5))
           * 2.2 * term_count / (term_count + 1.2 * (
               0.25 + 0.75 * doc_length / (SELECT avg(len(terms)) FROM error_documents)))) AS score
FROM asked JOIN error_postings USING (term)
GROUP BY request_id, document_no
