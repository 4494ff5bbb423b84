-- Each delivery with the time since the trace's delivery before it.
SELECT *,
    epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (PARTITION BY trace_id ORDER BY arrival_ts, receipt_id)
        AS pause_us
FROM spans
