SELECT trace_id, count(DISTINCT span_id) AS span_count, min(start_us) AS start_us,
    max(start_us + duration_us) AS end_us, bool_or(status_code = 'ERROR') AS has_error,
    bool_or(parent_span_id IS NULL) AS has_first_span, max(arrival_ts) AS last_arrival_ts,
    coalesce(string_agg(DISTINCT service_name, ',' ORDER BY service_name), '') AS services
FROM spans
GROUP BY trace_id
