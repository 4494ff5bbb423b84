SELECT topic, record_id, line AS msg_value FROM tagged_messages
