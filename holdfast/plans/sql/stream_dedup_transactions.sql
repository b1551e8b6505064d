-- uses: parse_transactions
SELECT DISTINCT * EXCLUDE (msg_offset) FROM parse_transactions
