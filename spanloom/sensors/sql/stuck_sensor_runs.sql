WITH steps AS (
    SELECT *, coalesce(reading <> lag(reading) OVER w OR at_us - lag(at_us) OVER w > 10000000, true) AS begins
    FROM named_series
    WINDOW w AS (PARTITION BY sensor_name, metric ORDER BY at_us, tick_id)
), runs AS (
    SELECT *, last(if(begins, tick_id, NULL) IGNORE NULLS) OVER w AS first_tick_id
    FROM steps
    WINDOW w AS (PARTITION BY sensor_name, metric ORDER BY at_us, tick_id)
)
SELECT sensor_name, metric, first_tick_id, reading, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM runs
GROUP BY ALL
HAVING readings >= 15
