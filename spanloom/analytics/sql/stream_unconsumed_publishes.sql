SELECT trace_id, span_id, service_name, span_name, arrival_ts, failed AS send_failed
FROM stored_spans p
WHERE kind = 'PRODUCER' AND NOT EXISTS (
    FROM stored_spans c
    WHERE c.kind = 'CONSUMER' AND c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
        AND abs(epoch_us(c.arrival_ts) - epoch_us(p.arrival_ts)) <= 300000000
)
