SELECT service AS service_name, span_name, date_trunc('hour', started) AS hour_start,
    (row_number() OVER (PARTITION BY service, span_name, hour_start ORDER BY duration_us DESC, trace_id, span_id))::int
        AS slow_rank,
    trace_id, span_id, duration_us
FROM stored_spans
QUALIFY slow_rank <= 3
