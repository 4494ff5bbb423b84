SELECT record_id, upper_value AS msg_value,
    coalesce(octet_length(m.msg_value), 0)::int AS bytes_in,
    coalesce(strlen(upper_value), 0)::int AS bytes_out,
    coalesce(len(list_filter(headers, lambda h: h.key IS DISTINCT FROM 'traceparent')), 0)::int + 2 AS header_count
FROM uppercased_input m
