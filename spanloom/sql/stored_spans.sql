-- Each span as its first delivery had it.
SELECT *,
    coalesce(service_name, 'unknown_service') AS service,
    start_us + duration_us AS end_us,
    status_code = 'ERROR' AS failed,
    make_timestamp(start_us) AS started,
    make_timestamp(epoch_us(arrival_ts)) AS arrived
FROM spans
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY receipt_id) = 1
