SELECT 'output-topic' AS topic, NULL::text AS msg_key, line AS msg_value FROM tagged_messages
