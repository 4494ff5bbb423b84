SELECT p.record_id, p.sensor_name, p.ts, p.reading AS pressure, t.reading AS temperature,
    p.at_us - t.at_us AS age_us
FROM (FROM sensor_readings WHERE topic = 'pressure-topic') p
LEFT JOIN (FROM sensor_readings WHERE topic = 'temperature-topic') t
    ON t.sensor_name = p.sensor_name AND t.at_us BETWEEN p.at_us - 60000000 AND p.at_us
QUALIFY row_number() OVER (PARTITION BY p.record_id ORDER BY t.at_us DESC, t.record_id DESC) = 1
