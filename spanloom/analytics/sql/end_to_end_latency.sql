SELECT source_name, sent_date, count(*) AS passages, count(*) FILTER (latency_us <= 1000000) AS on_time,
    quantile_disc(latency_us, 0.5) AS p50_us, quantile_disc(latency_us, 0.99) AS p99_us, max(latency_us) AS max_us
FROM (
    SELECT p.span_name AS source_name, p.started::date AS sent_date, s.end_us - p.start_us AS latency_us
    FROM stored_spans s
    JOIN stored_spans c ON c.trace_id = s.trace_id AND c.span_id = s.parent_span_id
    JOIN stored_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
    WHERE s.span_name = 'output-topic publish' AND c.kind = 'CONSUMER' AND p.kind = 'PRODUCER'
)
GROUP BY ALL
