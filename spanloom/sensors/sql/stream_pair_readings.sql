SELECT coalesce(p.sensor_name, t.sensor_name) AS sensor_name, p.record_id AS pressure_id,
    t.record_id AS temperature_id, p.reading AS pressure, t.reading AS temperature, least(p.ts, t.ts) AS ts
FROM (FROM sensor_readings WHERE topic = 'pressure-topic') p
FULL JOIN (FROM sensor_readings WHERE topic = 'temperature-topic') t
    ON t.sensor_name = p.sensor_name AND t.at_us BETWEEN p.at_us - 1000000 AND p.at_us + 1000000
