WITH versions AS (
    SELECT service_name, span_name, service_version, count(*) AS span_count, avg(failed::int) AS error_rate,
        quantile_disc(duration_us, 0.5) AS p50_us, min(start_us) AS debut_us
    FROM stored_spans
    WHERE service_name IS NOT NULL AND service_version IS NOT NULL AND duration_us >= 0
    GROUP BY ALL
)
SELECT * EXCLUDE (debut_us), lag(service_version) OVER releases AS previous_version,
    p50_us / nullif(lag(p50_us) OVER releases, 0) AS p50_ratio, lag(error_rate) OVER releases AS previous_error_rate
FROM versions
WINDOW releases AS (PARTITION BY service_name, span_name ORDER BY debut_us, service_version)
