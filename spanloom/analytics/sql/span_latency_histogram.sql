SELECT *,
    (sum(span_count) OVER (PARTITION BY service_name, hour_start ORDER BY upper_us))::bigint AS cumulative_count
FROM (
    SELECT service AS service_name, date_trunc('hour', started) AS hour_start,
        (2 ** ceil(log2(greatest(duration_us, 1))))::bigint AS upper_us, count(*) AS span_count
    FROM stored_spans
    WHERE duration_us >= 0
    GROUP BY ALL
)
