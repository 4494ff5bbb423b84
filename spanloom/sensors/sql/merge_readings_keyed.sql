SELECT record_key, line AS msg_value FROM tagged_messages
