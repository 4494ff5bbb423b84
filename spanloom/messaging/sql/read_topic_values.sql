SELECT topic, record_id, value_text AS msg_value
FROM decoded_messages
WHERE topic <> 'input-topic' AND value_text IS NOT NULL
