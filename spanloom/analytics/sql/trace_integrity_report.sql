SELECT s.trace_id, count(*) AS span_count, count(*) FILTER (s.parent_span_id IS NULL) AS first_spans,
    count(*) FILTER (s.parent_span_id IS NOT NULL AND p.span_id IS NULL) AS orphans,
    count(*) FILTER (s.parent_span_id = s.span_id) AS self_parents,
    count(*) FILTER (s.start_us < p.start_us) AS early_children,
    count(*) FILTER (s.duration_us < 0) AS negative_durations,
    count(*) FILTER (c.variants > 1) AS conflicting_spans
FROM stored_spans s
JOIN (SELECT trace_id, span_id, count(DISTINCT (duration_us, status_code)) AS variants FROM spans GROUP BY ALL) c
    ON c.trace_id = s.trace_id AND c.span_id = s.span_id
LEFT JOIN stored_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
GROUP BY s.trace_id
HAVING first_spans <> 1 OR orphans + self_parents + early_children + negative_durations + conflicting_spans > 0
