-- Each sensor message that has a value, with its label, record key and tagged line.
SELECT *,
    upper(replace(topic, '-topic', '')) AS label,
    replace(topic, '-topic', '-key') AS record_key,
    epoch_us(ts) // 1000 AS millis,
    label || '|' || value_text || '|' || millis AS line
FROM decoded_messages
WHERE topic <> 'input-topic' AND msg_value IS NOT NULL
