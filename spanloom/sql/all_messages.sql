-- The messages of the three topics.
SELECT * FROM pressure_topic UNION ALL SELECT * FROM temperature_topic UNION ALL SELECT * FROM input_topic
