SELECT trace_id, min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts, count(*) AS deliveries,
    count(DISTINCT span_id) AS span_count, min(start_us) AS start_us, max(start_us + duration_us) AS end_us
FROM (
    SELECT *, count(*) FILTER (pause_us > 10000000) OVER (PARTITION BY trace_id ORDER BY arrival_ts) AS fragment_no
    FROM span_pauses
)
GROUP BY trace_id, fragment_no
