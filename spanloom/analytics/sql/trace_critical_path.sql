WITH last_spans AS (
    SELECT trace_id, lineage FROM span_tree
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY end_us DESC, span_id) = 1
)
SELECT trace_id, depth AS step_no, span_id, span_name,
    coalesce(lead(start_us) OVER (PARTITION BY trace_id ORDER BY depth) - start_us, duration_us) AS share_us
FROM (SELECT trace_id, unnest(lineage) AS span_id FROM last_spans) JOIN span_tree USING (trace_id, span_id)
