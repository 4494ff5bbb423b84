SELECT request_id, trace_id, span_id, nullif(lower(span ->> 'parentSpanId'), '') AS parent_span_id,
    service_name, span_name,
    CASE span ->> 'kind'
        WHEN '1' THEN 'INTERNAL' WHEN '2' THEN 'SERVER' WHEN '3' THEN 'CLIENT'
        WHEN '4' THEN 'PRODUCER' WHEN '5' THEN 'CONSUMER' ELSE 'UNSPECIFIED'
    END AS kind,
    CASE span ->> '$.status.code' WHEN '1' THEN 'OK' WHEN '2' THEN 'ERROR' ELSE 'UNSET' END AS status_code,
    start_ns // 1000 AS start_us, end_ns // 1000 - start_ns // 1000 AS duration_us, received_ts AS arrival_ts
FROM received_spans
