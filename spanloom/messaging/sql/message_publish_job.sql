SELECT topic, record_id, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex, 0 AS header_count FROM all_messages
