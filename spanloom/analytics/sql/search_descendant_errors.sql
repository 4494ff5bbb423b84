WITH RECURSIVE upwards AS (
    SELECT trace_id, span_id AS failure, span_id, parent_span_id, [span_id] AS visited FROM stored_spans WHERE failed
    UNION ALL
    SELECT p.trace_id, failure, p.span_id, p.parent_span_id, list_append(visited, p.span_id)
    FROM upwards s JOIN stored_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    WHERE NOT list_contains(visited, p.span_id)
)
SELECT trace_id, span_id, span_name, count(*) AS failed_descendants, (min(len(visited)) - 1)::int AS nearest_hops,
    first(failure ORDER BY len(visited), failure) AS nearest_span_id
FROM upwards JOIN stored_spans USING (trace_id, span_id)
WHERE kind = 'PRODUCER' AND NOT failed
GROUP BY ALL
