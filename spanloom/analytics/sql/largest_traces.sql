WITH traces AS (
    SELECT trace_id, count(*) AS span_count,
        coalesce(sum(list_sum(list_transform(attributes, lambda a: strlen(concat(a.key, a.value))))), 0)::bigint
            AS attribute_bytes
    FROM stored_spans
    GROUP BY trace_id
), busiest AS (
    SELECT trace_id, parent_span_id AS busiest_parent, count(*) AS children
    FROM stored_spans
    WHERE parent_span_id IS NOT NULL
    GROUP BY trace_id, parent_span_id
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY count(*) DESC, parent_span_id) = 1
)
SELECT (row_number() OVER (ORDER BY span_count DESC, trace_id))::int AS size_rank, trace_id, span_count,
    span_count / sum(span_count) OVER () AS share, attribute_bytes, busiest_parent, coalesce(children, 0) AS fan_out
FROM traces LEFT JOIN busiest USING (trace_id)
QUALIFY size_rank <= 100
