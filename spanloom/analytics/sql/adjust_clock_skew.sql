WITH RECURSIVE shifted AS (
    SELECT trace_id, span_id, instance_name, 0::bigint AS shift_us, start_us FROM span_tree WHERE depth = 0
    UNION ALL
    SELECT s.trace_id, s.span_id, s.instance_name,
        CASE
            WHEN s.instance_name = p.instance_name THEN p.shift_us
            ELSE greatest(p.start_us + p.shift_us - s.start_us, 0)
        END,
        s.start_us
    FROM shifted p JOIN stored_spans s ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
)
SELECT trace_id, span_id, shift_us, start_us + shift_us AS adjusted_start_us FROM shifted WHERE shift_us > 0
