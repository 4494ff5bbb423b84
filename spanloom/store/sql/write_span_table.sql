SELECT block_start, block_start::date AS arrival_date, count(*) AS row_count, count(DISTINCT trace_id) AS trace_count,
    min(trace_id) AS min_trace_id, max(trace_id) AS max_trace_id,
    min(start_us) AS min_start_us, max(start_us + duration_us) AS max_end_us,
    coalesce(sum(len(attributes)), 0)::bigint AS attribute_entries
FROM (SELECT *, make_timestamp(epoch_us(arrival_ts) // 300000000 * 300000000) AS block_start FROM spans)
GROUP BY block_start
