-- Each message with its kind and payload, or the reason why it has none.
SELECT msg_offset, received_at, body,
       if(json_exists(doc, '$.event_type'), doc ->> '$.event_type', 'TXN') AS kind,
       if(json_exists(doc, '$.payload'), json_extract(doc, '$.payload'), doc) AS payload,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN kind IS NULL OR kind NOT IN ('TXN', 'LOG', 'USER') THEN 'unknown_type'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload' END AS reason
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM topic_messages)
