SELECT sensor_name, ts AS last_seen_ts, back_ts, epoch_us(coalesce(back_ts, latest_ts)) - epoch_us(ts) AS silent_us
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY sensor_name ORDER BY ts) AS back_ts, max(ts) OVER () AS latest_ts
    FROM (SELECT DISTINCT sensor_name, ts FROM sensor_ticks WHERE sensor_name IS NOT NULL)
)
WHERE silent_us > 10000000
