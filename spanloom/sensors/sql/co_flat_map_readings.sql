SELECT * FROM (
    SELECT 'PRESSURE' AS label, record_id, generate_subscripts(pieces, 1)::int AS piece_no, unnest(pieces) AS piece
    FROM (SELECT *, string_split(value_text, '|') AS pieces FROM decoded_messages WHERE topic = 'pressure-topic')
) WHERE piece <> ''
UNION ALL
SELECT 'TEMPERATURE', record_id, 1, value_text
FROM decoded_messages
WHERE topic = 'temperature-topic' AND reading IS NOT NULL
