WITH entries AS (
    SELECT request_id, trace_id, span_id, generate_subscripts(items, 1)::int AS entry_no, unnest(items) AS entry
    FROM (SELECT *, json_extract(span, '$.attributes[*]') AS items FROM received_spans)
), typed AS (
    SELECT *, entry ->> '$.value.stringValue' AS string_value,
        try_cast(regexp_extract(entry ->> '$.value.intValue', '^-?[0-9]+$') AS bigint) AS int_value,
        try_cast(entry ->> '$.value.doubleValue' AS double) AS double_value,
        try_cast(entry ->> '$.value.boolValue' AS boolean) AS bool_value
    FROM entries
)
SELECT request_id, trace_id, span_id, entry_no, entry ->> 'key' AS attr_key,
    CASE
        WHEN string_value IS NOT NULL THEN 'string' WHEN int_value IS NOT NULL THEN 'int'
        WHEN double_value IS NOT NULL THEN 'double' WHEN bool_value IS NOT NULL THEN 'bool' ELSE 'other'
    END AS value_type,
    string_value, int_value, double_value, bool_value
FROM typed
