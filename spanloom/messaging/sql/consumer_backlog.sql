WITH committed AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY commit_ts DESC, next_offset DESC) = 1
), subscribed AS (
    SELECT group_name, topic, partition_no, if(start_policy = 'earliest', 'earliest', 'latest') AS policy,
        coalesce(min(log_offset) FILTER (start_policy = 'earliest' OR ts >= joined_ts), max(log_offset) + 1) AS start
    FROM topic_subscriptions JOIN all_messages USING (topic)
    GROUP BY ALL
), positions AS (
    SELECT group_name, topic, partition_no, commit_ts, if(commit_ts IS NULL, policy, 'commit') AS basis,
        coalesce(next_offset, start) AS next_offset
    FROM committed FULL JOIN subscribed USING (group_name, topic, partition_no)
)
SELECT p.*, count(m.record_id) AS unread_messages,
    coalesce(sum(octet_length(m.msg_value)), 0)::bigint AS unread_bytes, min(m.ts) AS oldest_unread_ts
FROM positions p
LEFT JOIN all_messages m ON m.topic = p.topic AND m.partition_no = p.partition_no AND m.log_offset >= p.next_offset
GROUP BY ALL
