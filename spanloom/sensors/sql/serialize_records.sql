SELECT tick_id,
    CASE WHEN pressure IS NULL OR temperature IS NULL THEN 'partial-topic' ELSE 'output-topic' END AS topic,
    hex(sensor_name) AS key_hex,
    hex(concat_ws('|', coalesce(pressure::text, 'null'), coalesce(temperature::text, 'null'), epoch_us(ts) // 1000))
        AS value_hex
FROM sensor_ticks
