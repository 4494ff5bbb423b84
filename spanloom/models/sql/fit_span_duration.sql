WITH points AS (
    SELECT service AS service_name, span_name, try_cast(size_text AS double) AS size, duration_us
    FROM message_spans
    WHERE kind IN ('PRODUCER', 'CONSUMER') AND duration_us >= 0 AND regexp_full_match(size_text, '[0-9]{1,9}')
), lines AS (
    SELECT service_name, span_name, count(*) AS span_count,
        regr_intercept(duration_us, size) AS base_us, regr_slope(duration_us, size) AS us_per_byte
    FROM points
    GROUP BY ALL
    HAVING min(size) < max(size)
)
SELECT lines.*, sqrt(avg((duration_us - base_us - us_per_byte * size) ** 2)) AS rmse_us
FROM lines JOIN points USING (service_name, span_name)
GROUP BY ALL
