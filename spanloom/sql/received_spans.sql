-- The valid spans of the export requests.
WITH resources AS (
    SELECT request_id, received_ts, unnest(items) AS resource, generate_subscripts(items, 1) AS resource_no
    FROM (SELECT *, json_extract(document, '$.resourceSpans[*]') AS items FROM shaped_requests)
), listed AS (
    SELECT request_id, received_ts, resource_no, unnest(items) AS span, generate_subscripts(items, 1) AS span_no,
        json_extract_string(list_filter(json_extract(resource, '$.resource.attributes[*]'),
            lambda a: json_extract_string(a, 'key') = 'service.name')[-1], '$.value.stringValue') AS service_name
    FROM (SELECT *, json_extract(resource, '$.scopeSpans[*].spans[*]') AS items FROM resources)
)
SELECT *,
    lower(span ->> 'traceId') AS trace_id,
    lower(span ->> 'spanId') AS span_id,
    coalesce(span ->> 'name', '') AS span_name,
    try_cast(regexp_extract(span ->> 'startTimeUnixNano', '^[0-9]+$') AS bigint) AS start_ns,
    try_cast(regexp_extract(span ->> 'endTimeUnixNano', '^[0-9]+$') AS bigint) AS end_ns
FROM listed
WHERE regexp_full_match(trace_id, '[0-9a-f]{32}') AND trace_id <> repeat('0', 32)
    AND regexp_full_match(span_id, '[0-9a-f]{16}') AND span_id <> repeat('0', 16)
    AND start_ns IS NOT NULL AND end_ns IS NOT NULL
