WITH copies AS (
    SELECT trace_id, span_id, 'stored' AS origin, span_name, start_us, arrival_ts, [0, receipt_id] AS turn FROM spans
    UNION ALL
    SELECT trace_id, span_id, 'inserted', span_name, start_ns // 1000, received_ts,
        [1, request_id, resource_no, span_no]
    FROM received_spans
)
SELECT trace_id, span_id, origin, span_name, start_us,
    count(*) OVER same_span AS deliveries, max(arrival_ts) OVER same_span AS last_arrival_ts
FROM copies
WINDOW same_span AS (PARTITION BY trace_id, span_id)
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY turn) = 1
