SELECT coalesce(c.topic, 'unknown') AS from_topic, p.service AS service_name, coalesce(p.topic, 'unknown') AS to_topic,
    count(*) AS sends, count(*) FILTER (p.failed) AS failed_sends,
    quantile_disc(p.end_us - c.start_us, 0.5) AS p50_hop_us, quantile_disc(p.end_us - c.start_us, 0.99) AS p99_hop_us
FROM message_spans p JOIN message_spans c ON c.trace_id = p.trace_id AND c.span_id = p.parent_span_id
WHERE p.kind = 'PRODUCER' AND c.kind = 'CONSUMER'
GROUP BY ALL
