SELECT service AS service_name, span_name, kind, make_timestamp(start_us // 300000000 * 300000000) AS window_start,
    count(*) AS span_count, count(*) FILTER (failed) AS error_spans,
    sum(duration_us)::bigint AS total_us, max(duration_us) AS max_us
FROM stored_spans
GROUP BY ALL
