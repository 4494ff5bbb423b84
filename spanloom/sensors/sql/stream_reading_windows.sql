SELECT topic, sensor_name, make_timestamp(slot * 300000000) AS window_start,
    count(*) AS readings, min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading
FROM (SELECT *, at_us // 300000000 - unnest([0, 1]) AS slot FROM sensor_readings)
GROUP BY ALL
