FROM transaction_ledger
ORDER BY posting_date DESC, COLUMNS(*)
LIMIT 20
