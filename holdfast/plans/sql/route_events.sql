-- uses: envelopes
SELECT msg_offset, if(reason IS NULL, kind, NULL) AS route, reason FROM envelopes
