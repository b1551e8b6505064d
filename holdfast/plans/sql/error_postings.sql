-- uses: error_documents
-- Each document's distinct terms with their counts.
SELECT document_no, term, count(*)::INT AS term_count, any_value(len(terms))::INT AS doc_length,
       count(*) OVER (PARTITION BY term) AS doc_freq
FROM (SELECT *, unnest(terms) AS term FROM error_documents)
GROUP BY document_no, term
