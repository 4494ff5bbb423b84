WITH rewinds AS (
    SELECT group_name, topic, partition_no, commit_ts,
        lag(next_offset) OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_ts, next_offset)
            AS from_offset,
        next_offset AS to_offset
    FROM (SELECT DISTINCT * FROM offset_commits)
    QUALIFY to_offset < from_offset
)
SELECT r.*, count(m.record_id) AS replayed
FROM rewinds r
LEFT JOIN all_messages m ON m.topic = r.topic AND m.partition_no = r.partition_no
    AND m.log_offset >= r.to_offset AND m.log_offset < r.from_offset
GROUP BY ALL
