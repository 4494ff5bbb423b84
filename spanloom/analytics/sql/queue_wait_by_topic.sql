SELECT topic, group_name, hour_start, count(*) AS pickups, count(*) FILTER (wait_us < 0) AS negative_waits,
    quantile_disc(wait_us, 0.5) AS p50_us, quantile_disc(wait_us, 0.95) AS p95_us, max(wait_us) AS max_us
FROM (
    SELECT coalesce(s.topic, 'unknown') AS topic, coalesce(s.group_name, 'unknown') AS group_name,
        date_trunc('hour', s.started) AS hour_start, s.start_us - p.end_us AS wait_us
    FROM message_spans s JOIN stored_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    WHERE s.kind = 'CONSUMER' AND p.kind = 'PRODUCER'
)
GROUP BY ALL
