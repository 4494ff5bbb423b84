WITH compared AS (
    SELECT *, max(epoch_us(ts)) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) - epoch_us(ts) AS late_us
    FROM all_messages
)
SELECT topic, partition_no, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::bigint AS value_bytes,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (late_us > 0) AS late_messages, max(late_us) AS max_late_us
FROM compared
GROUP BY topic, partition_no
