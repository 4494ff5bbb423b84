SELECT trace_id, 1 + count(*) FILTER (pause_us > 10000000) AS fragments, count(*) AS deliveries,
    count(DISTINCT span_id) AS span_count, min(start_ns) // 1000 AS start_us, max(end_ns) // 1000 AS end_us,
    max(received_ts) AS last_arrival_ts
FROM (
    SELECT *,
        epoch_us(received_ts) - lag(epoch_us(received_ts)) OVER (PARTITION BY trace_id ORDER BY received_ts) AS pause_us
    FROM received_spans
)
GROUP BY trace_id
