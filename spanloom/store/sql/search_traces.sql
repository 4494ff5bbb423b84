WITH traces AS (
    SELECT trace_id, min(start_us) AS start_us, max(end_us) - min(start_us) AS duration_us, count(*) AS span_count
    FROM stored_spans
    GROUP BY trace_id
), roots AS (
    SELECT trace_id, service_name AS root_service, span_name AS root_name
    FROM span_tree
    WHERE depth = 0
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_us, span_id) = 1
), named AS (
    SELECT DISTINCT q.*, s.trace_id
    FROM saved_searches q JOIN stored_spans s
        ON (q.service_name IS NULL OR q.service_name = s.service_name)
        AND (q.span_name IS NULL OR q.span_name = s.span_name)
    WHERE q.attr_key IS NULL
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY start_us DESC, trace_id))::int AS result_no,
    trace_id, start_us, duration_us, span_count, root_service, root_name
FROM named JOIN traces USING (trace_id) LEFT JOIN roots USING (trace_id)
WHERE coalesce(duration_us >= min_duration_us, true)
    AND coalesce(start_us >= epoch_us(from_ts), true) AND coalesce(start_us < epoch_us(to_ts), true)
QUALIFY result_no <= max_results
