-- The last value of each attribute key of each span.
SELECT trace_id, span_id, entry.key AS attr_key, entry.value AS attr_value
FROM (SELECT trace_id, span_id, unnest(attributes) AS entry, generate_subscripts(attributes, 1) AS n FROM stored_spans)
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id, entry.key ORDER BY n DESC) = 1
