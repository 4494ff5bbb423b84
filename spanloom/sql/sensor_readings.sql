-- The sensor messages that hold a plain integer and name their sensor.
SELECT topic, record_id, sensor_name, ts, epoch_us(ts) AS at_us, reading
FROM decoded_messages
WHERE topic <> 'input-topic' AND reading IS NOT NULL AND sensor_name IS NOT NULL
