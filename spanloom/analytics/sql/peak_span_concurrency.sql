WITH changes AS (
    SELECT service, unnest([start_us, end_us]) AS at_us, unnest([1, -1]) AS change
    FROM stored_spans
    WHERE duration_us > 0
), loads AS (
    SELECT *, (sum(change) OVER (PARTITION BY service ORDER BY at_us))::bigint AS open_spans FROM changes
)
SELECT service AS service_name, date_trunc('hour', make_timestamp(at_us)) AS hour_start, count(*) AS started,
    max(open_spans) AS peak_open, first(at_us ORDER BY open_spans DESC, at_us) AS peak_us
FROM loads
WHERE change = 1
GROUP BY ALL
