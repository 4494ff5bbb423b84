WITH hourly AS (
    SELECT service, date_trunc('hour', arrived) AS hour_start, count(*) FILTER (failed) AS errors, count(*) AS total
    FROM stored_spans
    GROUP BY ALL
    HAVING count(*) >= 20
), high AS (
    SELECT service, hour_start, (
        SELECT min(later.hour_start) FROM hourly later
        WHERE later.service = h.service AND later.hour_start > h.hour_start AND 100 * later.errors < 3 * later.total
    ) AS closed_hour
    FROM hourly h
    WHERE 10 * errors >= total
), alerts AS (
    SELECT service, min(hour_start) AS opened_hour, closed_hour FROM high GROUP BY ALL
)
SELECT service AS service_name, opened_hour, closed_hour, sum(errors)::bigint AS error_spans,
    max(errors / total) AS peak_rate
FROM alerts JOIN hourly USING (service)
WHERE hour_start >= opened_hour AND coalesce(hour_start < closed_hour, true)
GROUP BY ALL
