SELECT line AS msg_value FROM tagged_messages
