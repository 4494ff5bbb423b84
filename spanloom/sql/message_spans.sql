-- Each span with the attributes that name its message.
SELECT * FROM stored_spans LEFT JOIN (
    SELECT trace_id, span_id,
        max(attr_value) FILTER (attr_key = 'messaging.destination.name') AS topic,
        max(attr_value) FILTER (attr_key = 'messaging.destination.partition.id') AS partition_text,
        max(attr_value) FILTER (attr_key = 'messaging.message.offset') AS offset_text,
        max(attr_value) FILTER (attr_key = 'messaging.message.body.size') AS size_text,
        max(attr_value) FILTER (attr_key = 'messaging.consumer.group.name') AS group_name
    FROM span_attributes
    GROUP BY ALL
) USING (trace_id, span_id)
