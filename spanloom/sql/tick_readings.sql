-- One row per tick and metric that it has.
SELECT tick_id, ts, 'pressure' AS metric, pressure AS reading FROM sensor_ticks WHERE pressure IS NOT NULL
UNION ALL
SELECT tick_id, ts, 'temperature', temperature FROM sensor_ticks WHERE temperature IS NOT NULL
