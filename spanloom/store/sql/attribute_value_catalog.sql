SELECT attr_key, (row_number() OVER (PARTITION BY attr_key ORDER BY count(*) DESC, attr_value))::int AS value_rank,
    attr_value, count(*) AS value_spans,
    (sum(count(*)) OVER (PARTITION BY attr_key))::bigint AS key_spans,
    count(*) OVER (PARTITION BY attr_key) AS key_values
FROM span_attributes
WHERE attr_key IS NOT NULL AND attr_value IS NOT NULL
GROUP BY attr_key, attr_value
QUALIFY value_rank <= 20
