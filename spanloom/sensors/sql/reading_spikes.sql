WITH histories AS (
    SELECT *, list(reading) OVER before AS history, min(at_us) OVER before AS oldest_us
    FROM sensor_readings
    WINDOW before AS (PARTITION BY topic, sensor_name ORDER BY ts, record_id ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
), centred AS (
    SELECT *, list_sort(history)[5] AS baseline FROM histories WHERE len(history) = 9 AND at_us - oldest_us <= 60000000
), scored AS (
    SELECT *, list_sort(list_transform(history, lambda past: abs(past::bigint - baseline)))[5] AS spread FROM centred
)
SELECT topic, record_id, sensor_name, reading, baseline, spread
FROM scored
WHERE abs(reading::bigint - baseline) > 4 * greatest(spread, 1)
