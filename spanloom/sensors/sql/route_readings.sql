SELECT tick_id, metric || '-topic' AS topic, metric AS msg_key, reading::text AS msg_value, ts FROM tick_readings
