WITH children AS (
    SELECT p.trace_id, p.span_id, greatest(s.start_us, p.start_us) AS from_us, least(s.end_us, p.end_us) AS to_us
    FROM stored_spans s JOIN stored_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    WHERE s.span_id <> p.span_id
), changes AS (
    SELECT trace_id, span_id, unnest([from_us, to_us]) AS at_us, unnest([1, -1]) AS change
    FROM children
    WHERE from_us < to_us
), stretches AS (
    SELECT trace_id, span_id, sum(change) OVER in_time AS running, lead(at_us) OVER in_time - at_us AS length_us
    FROM changes
    WINDOW in_time AS (PARTITION BY trace_id, span_id ORDER BY at_us)
)
SELECT trace_id, span_id, coalesce(counted, 0) AS child_count, coalesce(covered, 0)::bigint AS covered_us,
    greatest(duration_us, 0) - covered_us AS self_us
FROM stored_spans
LEFT JOIN (SELECT trace_id, span_id, count(*) AS counted FROM children GROUP BY ALL) USING (trace_id, span_id)
LEFT JOIN (SELECT trace_id, span_id, sum(length_us) AS covered FROM stretches WHERE running > 0 GROUP BY ALL)
    USING (trace_id, span_id)
