-- The export requests whose payload is one JSON object with lists of objects where lists belong.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE '0' END::json AS document FROM span_requests
)
SELECT * FROM parsed
WHERE json_type(document) = 'OBJECT'
    AND list_has_all(['ARRAY', 'NULL'], [coalesce(json_type(document, '$.resourceSpans'), 'NULL')]
        || json_type(document, '$.resourceSpans[*].scopeSpans')
        || json_type(document, '$.resourceSpans[*].scopeSpans[*].spans'))
    AND list_has_all(['OBJECT'], json_type(document, '$.resourceSpans[*]')
        || json_type(document, '$.resourceSpans[*].scopeSpans[*]')
        || json_type(document, '$.resourceSpans[*].scopeSpans[*].spans[*]'))
