-- uses: scores_at_moments
FROM scores_at_moments WHERE computed_at::DATE = DATE '2024-01-31'
