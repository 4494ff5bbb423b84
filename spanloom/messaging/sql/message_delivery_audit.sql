SELECT g.group_name, m.topic, m.partition_no, m.log_offset, m.record_id, count(s.span_id) AS times_processed,
    CASE WHEN count(s.span_id) = 0 THEN 'unseen' ELSE 'repeated' END AS verdict
FROM topic_subscriptions g
JOIN all_messages m ON m.topic = g.topic
LEFT JOIN (FROM message_spans WHERE kind = 'CONSUMER') s ON s.group_name = g.group_name AND s.topic = m.topic
    AND s.partition_text = m.partition_no::text AND s.offset_text = m.log_offset::text
WHERE g.traced AND (g.start_policy = 'earliest' OR m.ts >= g.joined_ts)
GROUP BY ALL
HAVING count(s.span_id) <> 1
