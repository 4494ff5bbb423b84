SELECT s.group_name, m.topic, m.partition_no, m.log_offset, m.record_id, count(*) AS attempts,
    last(s.status_message ORDER BY s.start_us, s.trace_id, s.span_id) AS last_error,
    hex(m.msg_key) AS key_hex, hex(m.msg_value) AS value_hex,
    to_json(list_transform(m.headers, lambda h: {'key': h.key, 'value': hex(h.value)}))::text AS headers_json
FROM all_messages m
JOIN message_spans s
    ON s.topic = m.topic AND s.partition_text = m.partition_no::text AND s.offset_text = m.log_offset::text
WHERE s.kind = 'CONSUMER' AND s.group_name IS NOT NULL
GROUP BY ALL
HAVING bool_and(s.failed)
