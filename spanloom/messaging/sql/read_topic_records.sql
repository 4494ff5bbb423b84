SELECT record_id, key_text AS msg_key, value_text AS msg_value FROM decoded_messages WHERE topic = 'input-topic'
