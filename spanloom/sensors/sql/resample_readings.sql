WITH points AS (
    SELECT sensor_name, metric, at_us, avg(reading) AS level
    FROM named_series
    WHERE if(metric = 'pressure', reading BETWEEN 900 AND 1199, reading BETWEEN 20 AND 34)
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT sensor_name, metric, (at_us // 2000000 + unnest(range(7))) * 2000000 AS grid_us FROM points
), filled AS (
    SELECT g.*, a.level + if(b.at_us > a.at_us, (b.level - a.level) * (grid_us - a.at_us) / (b.at_us - a.at_us), 0)
        AS level
    FROM grid g
    ASOF JOIN points a ON a.sensor_name = g.sensor_name AND a.metric = g.metric AND grid_us >= a.at_us
    ASOF JOIN points b ON b.sensor_name = g.sensor_name AND b.metric = g.metric AND grid_us <= b.at_us
    WHERE b.at_us - a.at_us <= 10000000
)
SELECT sensor_name, make_timestamp(grid_us) AS grid_ts,
    max(level) FILTER (metric = 'pressure') AS pressure, max(level) FILTER (metric = 'temperature') AS temperature
FROM filled
GROUP BY ALL
