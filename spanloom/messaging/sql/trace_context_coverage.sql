SELECT topic, make_timestamp(epoch_us(ts))::date AS sent_date, count(*) AS messages,
    count(*) FILTER (context_header IS NULL) AS missing,
    count(*) FILTER (context_header IS NOT NULL AND sender_trace_id IS NULL) AS invalid,
    count(sender_trace_id) AS valid,
    count(s.trace_id) AS stored
FROM decoded_messages
LEFT JOIN (SELECT DISTINCT trace_id, span_id FROM spans) s
    ON s.trace_id = sender_trace_id AND s.span_id = sender_span_id
GROUP BY ALL
