SELECT record_id, 'output-topic' AS topic, upper_key AS msg_key, upper_value AS msg_value FROM uppercased_input
