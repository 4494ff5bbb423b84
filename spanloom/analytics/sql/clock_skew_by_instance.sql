SELECT p.instance_name AS parent_instance, s.instance_name AS child_instance, count(*) AS handovers,
    count(*) FILTER (s.start_us < p.start_us) AS early_handovers,
    quantile_disc(s.start_us - p.start_us, 0.5) AS p50_lead_us,
    greatest(max(p.start_us - s.start_us), 0) AS least_skew_us
FROM stored_spans s JOIN stored_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
WHERE p.instance_name <> s.instance_name
GROUP BY ALL
