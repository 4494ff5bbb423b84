WITH ends AS (
    SELECT c.*, max(m.log_offset) + 1 AS end_offset
    FROM offset_commits c
    LEFT JOIN all_messages m ON m.topic = c.topic AND m.partition_no = c.partition_no AND m.ts <= c.commit_ts
    GROUP BY ALL
)
SELECT *,
    CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - next_offset, 0) END AS offset_lag,
    row_number() OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_ts DESC, next_offset DESC) = 1
        AS is_current
FROM ends
