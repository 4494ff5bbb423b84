WITH failures AS (
    SELECT * FROM stored_spans WHERE failed
), marked AS (
    SELECT *,
        NOT EXISTS (FROM failures c WHERE c.trace_id = f.trace_id AND c.parent_span_id = f.span_id
            AND c.span_id <> f.span_id) AS is_origin,
        EXISTS (FROM failures p WHERE p.trace_id = f.trace_id AND p.span_id = f.parent_span_id
            AND p.span_id <> f.span_id) AS parent_failed
    FROM failures f
), commonest AS (
    SELECT service, span_name, status_message AS top_message
    FROM marked
    WHERE is_origin AND status_message IS NOT NULL
    GROUP BY service, span_name, status_message
    QUALIFY row_number() OVER (PARTITION BY service, span_name ORDER BY count(*) DESC, status_message) = 1
)
SELECT service AS service_name, span_name, count(*) AS failed_spans, count(*) FILTER (is_origin) AS origins,
    count(*) FILTER (is_origin AND parent_failed) AS passed_up,
    count(DISTINCT trace_id) FILTER (is_origin) AS origin_traces, top_message
FROM marked LEFT JOIN commonest USING (service, span_name)
GROUP BY ALL
