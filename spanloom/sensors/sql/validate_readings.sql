SELECT topic, record_id, reading,
    CASE
        WHEN coalesce(value_text, '') = '' THEN 'missing'
        WHEN reading IS NULL THEN 'malformed'
        WHEN topic = 'pressure-topic' AND reading BETWEEN 900 AND 1199 THEN 'ok'
        WHEN topic = 'temperature-topic' AND reading BETWEEN 20 AND 34 THEN 'ok'
        ELSE 'out_of_range'
    END AS verdict
FROM decoded_messages
WHERE topic <> 'input-topic'
