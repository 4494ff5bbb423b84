SELECT record_id, key_text AS msg_key, 'Consumed message: ' || coalesce(value_text, 'null') AS entry
FROM decoded_messages
WHERE topic = 'input-topic'
