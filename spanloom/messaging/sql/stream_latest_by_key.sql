SELECT hex(msg_key) AS key_hex, record_id, ts, value_text AS msg_value
FROM decoded_messages
WHERE topic = 'input-topic' AND msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts DESC, record_id DESC) = 1 AND value_text IS NOT NULL
