WITH counted AS (
    SELECT request_id, protocol, listed, coalesce(usable, 0) AS accepted, coalesce(listed, 0) - accepted AS rejected
    FROM span_requests
    LEFT JOIN (
        SELECT request_id, len(json_extract(document, '$.resourceSpans[*].scopeSpans[*].spans[*]')) AS listed
        FROM shaped_requests
    ) USING (request_id)
    LEFT JOIN (SELECT request_id, count(*) AS usable FROM received_spans GROUP BY ALL) USING (request_id)
)
SELECT request_id, protocol, accepted, rejected,
    CASE
        WHEN listed IS NULL THEN 'malformed' WHEN listed = 0 THEN 'empty'
        WHEN rejected = 0 THEN 'accepted' WHEN accepted = 0 THEN 'rejected' ELSE 'partial'
    END AS verdict
FROM counted
