SELECT topic, hex(msg_key) AS key_hex, (sum(count(*)) OVER (PARTITION BY topic))::bigint AS topic_messages,
    count(*) AS estimated_messages
FROM all_messages
WHERE msg_key IS NOT NULL
GROUP BY topic, msg_key
QUALIFY 100 * count(*) >= topic_messages
