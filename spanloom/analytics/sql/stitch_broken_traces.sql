WITH RECURSIVE mentions AS (
    SELECT DISTINCT trace_id, min(trace_id) OVER (PARTITION BY topic, partition_text, offset_text) AS other
    FROM message_spans
    WHERE topic IS NOT NULL AND partition_text IS NOT NULL AND offset_text IS NOT NULL
), links AS (
    SELECT DISTINCT unnest([trace_id, other]) AS a, unnest([other, trace_id]) AS b FROM mentions WHERE trace_id <> other
), reached AS (
    SELECT a AS trace_id, a AS origin FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = trace_id
)
SELECT trace_id, journey_id, count(*) OVER journey AS journey_traces,
    (sum(span_count) OVER journey)::bigint AS journey_spans
FROM (SELECT trace_id, min(origin) AS journey_id FROM reached GROUP BY trace_id)
JOIN (SELECT trace_id, count(*) AS span_count FROM stored_spans GROUP BY trace_id) USING (trace_id)
WINDOW journey AS (PARTITION BY journey_id)
