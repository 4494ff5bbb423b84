WITH saved AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY commit_ts DESC, next_offset DESC) = 1
), offered AS (
    SELECT *,
        CASE WHEN next_offset IS NOT NULL THEN 'commit' WHEN start_policy = 'earliest' THEN 'earliest' ELSE 'latest' END
            AS basis,
        min(log_offset) FILTER (ts >= joined_ts) OVER (PARTITION BY group_name, topic, partition_no) AS since_joining
    FROM topic_subscriptions JOIN all_messages USING (topic) LEFT JOIN saved USING (group_name, topic, partition_no)
)
SELECT group_name, topic, partition_no, log_offset, record_id, basis
FROM offered
WHERE basis = 'earliest' OR log_offset >= coalesce(next_offset, since_joining)
