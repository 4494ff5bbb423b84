SELECT trace_id, span_id, parent_span_id, service_name, span_name, duration_us,
    start_us - min(start_us) OVER (PARTITION BY trace_id) AS offset_us, depth
FROM stored_spans
JOIN asked_traces USING (trace_id)
LEFT JOIN (SELECT trace_id, span_id, depth FROM span_tree) USING (trace_id, span_id)
