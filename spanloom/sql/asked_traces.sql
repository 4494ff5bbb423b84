-- The distinct traces that the lookups name.
SELECT DISTINCT lpad(lower(trim(trace_text, ' ')), 32, '0') AS trace_id
FROM trace_lookups
WHERE regexp_full_match(trim(trace_text, ' '), '[0-9a-fA-F]{1,32}')
