SELECT record_id, 'output-topic' AS topic, NULL::text AS msg_key, value_text AS msg_value
FROM decoded_messages m
WHERE m.topic = 'input-topic' AND value_text IS NOT NULL
