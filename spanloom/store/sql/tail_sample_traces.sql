SELECT trace_id, reason, CASE WHEN reason = 'baseline' THEN 10 ELSE 1 END AS weight, span_count, duration_us
FROM (
    SELECT trace_id, count(*) AS span_count, max(end_us) - min(start_us) AS duration_us,
        CASE
            WHEN bool_or(failed) THEN 'error'
            WHEN max(end_us) - min(start_us) >= 5000000 THEN 'slow'
            WHEN ('0x' || right(trace_id, 8))::bigint % 10 = 0 THEN 'baseline'
        END AS reason
    FROM stored_spans
    GROUP BY trace_id
)
WHERE reason IS NOT NULL
