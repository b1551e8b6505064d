-- uses: checked_messages
SELECT msg_offset, reason, body FROM checked_messages WHERE reason IS NOT NULL
