-- Each message with its key, value and headers as text, its reading, and the ids of a valid trace context.
-- Bytes are split in hex into whole UTF-8 sequences and broken starts of one; each broken one becomes U+FFFD.
WITH picked AS (
    SELECT *,
        list_filter(headers, lambda h: h.key = 'traceparent')[-1] AS context_header,
        list_filter(headers, lambda h: h.key = 'sensor-name')[-1] AS sensor_header
    FROM all_messages
), decoded AS (
    SELECT *, list_transform([msg_key, msg_value, context_header.value, sensor_header.value], lambda bytes:
        CASE WHEN bytes IS NOT NULL THEN coalesce(array_to_string(list_transform(
            regexp_extract_all(hex(bytes),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F[123][89AB].|F48.)(?:[89AB].){0,2}|..'),
            lambda unit: decode(unhex(
                CASE WHEN regexp_full_match(unit, '[0-7].|[CD].{3}|E.{5}|F.{7}') THEN unit ELSE 'EFBFBD' END))
        ), ''), '') END) AS texts
    FROM picked
), checked AS (
    SELECT *, regexp_full_match(texts[3], '00-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-f]{2}')
        AND texts[3][4:35] <> repeat('0', 32) AND texts[3][37:52] <> repeat('0', 16) AS has_context
    FROM decoded
)
SELECT *,
    texts[1] AS key_text,
    texts[2] AS value_text,
    texts[4] AS sensor_name,
    CASE WHEN regexp_full_match(texts[2], '-?[0-9]{1,9}') THEN try_cast(texts[2] AS int) END AS reading,
    CASE WHEN has_context THEN texts[3][4:35] END AS sender_trace_id,
    CASE WHEN has_context THEN texts[3][37:52] END AS sender_span_id
FROM checked
