SELECT search_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY start_us DESC, trace_id, span_id))::int AS result_no,
    trace_id, span_id, start_us, duration_us, a.attr_value AS found_value
FROM stored_spans s JOIN span_attributes a USING (trace_id, span_id) JOIN saved_searches q USING (attr_key)
WHERE (q.attr_value IS NULL OR q.attr_value = a.attr_value)
    AND (q.service_name IS NULL OR q.service_name = s.service_name)
    AND (q.span_name IS NULL OR q.span_name = s.span_name)
    AND coalesce(duration_us >= min_duration_us, true)
    AND coalesce(start_us >= epoch_us(from_ts), true) AND coalesce(start_us < epoch_us(to_ts), true)
QUALIFY result_no <= max_results
