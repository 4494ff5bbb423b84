WITH RECURSIVE judged AS (
    SELECT *, kind IN ('PRODUCER', 'CONSUMER') OR failed AS is_kept FROM stored_spans
), climbed AS (
    SELECT trace_id, span_id, parent_span_id FROM judged WHERE is_kept
    UNION
    SELECT c.trace_id, c.span_id, d.parent_span_id
    FROM climbed c JOIN judged d ON d.trace_id = c.trace_id AND d.span_id = c.parent_span_id AND NOT d.is_kept
), settled AS (
    SELECT c.trace_id, c.span_id, c.parent_span_id AS new_parent
    FROM climbed c ANTI JOIN judged d ON d.trace_id = c.trace_id AND d.span_id = c.parent_span_id AND NOT d.is_kept
)
SELECT trace_id, span_id, new_parent AS parent_span_id, span_name,
    coalesce(len(list_filter(attributes, lambda a: a.key IS DISTINCT FROM 'exception.stacktrace')), 0)::int
        AS attribute_count,
    sha256(list_filter(attributes, lambda a: a.key = 'messaging.message.key')[-1].value) AS message_key
FROM judged LEFT JOIN settled USING (trace_id, span_id)
WHERE is_kept
