SELECT call_path, depth, count(*) AS span_count, count(DISTINCT trace_id) AS trace_count,
    count(*) FILTER (failed) AS error_spans, sum(greatest(duration_us, 0))::bigint AS total_us
FROM span_tree
GROUP BY ALL
