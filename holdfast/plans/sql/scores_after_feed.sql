-- uses: scores_at_moments
-- Features, score and tier once the whole feed has been added to the extracts.
FROM scores_at_moments WHERE computed_at = TIMESTAMP '2024-02-03'
