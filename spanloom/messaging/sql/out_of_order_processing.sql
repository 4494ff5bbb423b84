WITH pickups AS (
    SELECT trace_id, span_id, group_name, topic, partition_text AS partition_id, attr_value AS message_key,
        try_cast(offset_text AS bigint) AS log_offset, start_us
    FROM message_spans JOIN span_attributes USING (trace_id, span_id)
    WHERE kind = 'CONSUMER' AND attr_key = 'messaging.message.key' AND regexp_full_match(offset_text, '[0-9]{1,18}')
)
SELECT p.* EXCLUDE (start_us), max(peer.log_offset) AS ahead_offset
FROM pickups p JOIN pickups peer USING (group_name, topic, partition_id, message_key)
WHERE peer.start_us < p.start_us AND peer.log_offset > p.log_offset
GROUP BY ALL
