SELECT trace_id, fragments, count(*) AS span_count, deliveries - count(*) AS repeats_removed,
    min(start_us) AS start_us, max(end_us) - min(start_us) AS duration_us,
    count(*) FILTER (failed) AS error_spans, count(DISTINCT service_name) AS service_count
FROM stored_spans JOIN (
    SELECT trace_id, 1 + count(*) FILTER (pause_us > 10000000) AS fragments, count(*) AS deliveries
    FROM span_pauses
    GROUP BY trace_id
) USING (trace_id)
GROUP BY trace_id, fragments, deliveries
