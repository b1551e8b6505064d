FROM interventions
ORDER BY created_at DESC NULLS LAST, intervention_id
LIMIT 50
