SELECT count(*) AS emails_sent_today FROM interventions WHERE created_at >= TIMESTAMP '2024-01-30'
