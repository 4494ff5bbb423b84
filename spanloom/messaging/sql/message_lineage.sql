WITH RECURSIVE placed AS (
    SELECT *, CASE WHEN topic || partition_text || offset_text IS NOT NULL THEN [topic, partition_text, offset_text] END
        AS place
    FROM message_spans
), climbed AS (
    SELECT trace_id, place AS sent, parent_span_id FROM placed WHERE kind = 'PRODUCER' AND place IS NOT NULL
    UNION
    SELECT c.trace_id, c.sent, p.parent_span_id
    FROM climbed c JOIN placed p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id AND p.kind <> 'CONSUMER'
), links AS (
    SELECT DISTINCT p.place AS taken, c.sent
    FROM climbed c JOIN placed p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id AND p.kind = 'CONSUMER'
), waves AS (
    SELECT topic, record_id, 0 AS hops, [[topic, partition_no::text, log_offset::text]] AS wave, wave AS seen
    FROM all_messages
    UNION ALL
    SELECT topic, record_id, hops + 1, list(DISTINCT sent), seen || list(DISTINCT sent)
    FROM (SELECT *, unnest(wave) AS taken FROM waves) JOIN links USING (taken)
    WHERE NOT list_contains(seen, sent)
    GROUP BY topic, record_id, hops, seen
)
SELECT topic AS source_topic, record_id, place[1] AS derived_topic, place[2] AS derived_partition,
    place[3] AS derived_offset, hops
FROM (SELECT *, unnest(wave) AS place FROM waves WHERE hops > 0)
