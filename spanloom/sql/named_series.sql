-- Each reading of a named sensor, once.
SELECT DISTINCT sensor_name, metric, tick_id, ts, epoch_us(ts) AS at_us, reading
FROM tick_readings JOIN sensor_ticks USING (tick_id, ts)
WHERE sensor_name IS NOT NULL
