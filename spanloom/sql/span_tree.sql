-- Each span that has a root, with its depth, its ancestors from the root down, and its call path.
WITH RECURSIVE walk AS (
    SELECT s.trace_id, s.span_id, 0 AS depth, [s.span_id] AS lineage, s.service || ':' || s.span_name AS call_path
    FROM stored_spans s ANTI JOIN stored_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    UNION ALL
    SELECT s.trace_id, s.span_id, depth + 1, list_append(lineage, s.span_id),
        call_path || ' > ' || s.service || ':' || s.span_name
    FROM walk p JOIN stored_spans s ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
)
SELECT * FROM walk JOIN stored_spans USING (trace_id, span_id)
