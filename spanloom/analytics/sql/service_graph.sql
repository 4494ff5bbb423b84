SELECT p.service AS caller, s.service AS callee,
    CASE WHEN p.kind = 'PRODUCER' AND s.kind = 'CONSUMER' THEN 'messaging' ELSE 'direct' END AS link,
    count(*) AS calls, count(*) FILTER (s.failed OR p.failed) AS failed_calls,
    count(DISTINCT s.trace_id) AS trace_count, avg(s.duration_us) AS mean_duration_us
FROM stored_spans s JOIN stored_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
WHERE p.service <> s.service
GROUP BY ALL
