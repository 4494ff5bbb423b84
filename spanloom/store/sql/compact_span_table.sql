SELECT make_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600000000) AS hour_start,
    count(DISTINCT epoch_us(arrival_ts) // 300000000) AS blocks_before, count(*) AS rows_before,
    count(DISTINCT (trace_id, span_id)) AS rows_after, count(DISTINCT trace_id) AS trace_count,
    min(trace_id) AS min_trace_id, max(trace_id) AS max_trace_id
FROM spans
GROUP BY hour_start
