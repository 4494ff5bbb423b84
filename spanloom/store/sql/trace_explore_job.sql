WITH kept AS (
    SELECT trace_id, span_id, service_name, span_name, start_ns // 1000 AS start_us, end_ns // 1000 AS end_us
    FROM received_spans
    QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY request_id, resource_no, span_no) = 1
), traces AS (
    SELECT trace_id, min(start_us) AS began_us, max(end_us) - min(start_us) AS lasted_us FROM kept GROUP BY trace_id
), listed AS (
    SELECT search_id, trace_id
    FROM (
        SELECT DISTINCT q.*, s.trace_id
        FROM saved_searches q JOIN kept s
            ON (q.service_name IS NULL OR q.service_name = s.service_name)
            AND (q.span_name IS NULL OR q.span_name = s.span_name)
        WHERE q.attr_key IS NULL
    ) JOIN traces USING (trace_id)
    WHERE coalesce(lasted_us >= min_duration_us, true)
        AND coalesce(began_us >= epoch_us(from_ts), true) AND coalesce(began_us < epoch_us(to_ts), true)
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY began_us DESC, trace_id) <= max_results
), wanted AS (
    SELECT trace_id, bool_or(search_id IS NULL) AS looked_up, count(search_id) AS searches
    FROM (FROM listed UNION ALL BY NAME FROM asked_traces)
    GROUP BY trace_id
)
SELECT trace_id, span_id, span_name, end_us - start_us AS duration_us, start_us - began_us AS offset_us,
    looked_up, searches
FROM kept JOIN traces USING (trace_id) JOIN wanted USING (trace_id)
