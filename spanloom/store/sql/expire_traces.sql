SELECT make_timestamp(epoch_us(arrival_ts))::date AS arrival_date, count(*) FILTER (NOT lives) AS rows_deleted,
    count(*) FILTER (lives) AS rows_kept, count(DISTINCT trace_id) FILTER (lives) AS traces_kept
FROM (
    SELECT *, max(arrival_ts) OVER (PARTITION BY trace_id) >= max(arrival_ts) OVER () - INTERVAL 48 HOURS AS lives
    FROM spans
)
GROUP BY arrival_date
