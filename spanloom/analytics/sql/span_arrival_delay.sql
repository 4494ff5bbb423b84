SELECT service AS service_name, arrived::date AS arrival_date, count(*) AS span_count,
    sum(copies - 1)::bigint AS redeliveries, count(*) FILTER (delay_us > 10000000) AS late_spans,
    quantile_disc(delay_us, 0.5) AS p50_us, quantile_disc(delay_us, 0.99) AS p99_us, max(delay_us) AS max_us
FROM (SELECT *, epoch_us(arrival_ts) - end_us AS delay_us FROM stored_spans)
JOIN (SELECT trace_id, span_id, count(*) AS copies FROM spans GROUP BY ALL) USING (trace_id, span_id)
GROUP BY ALL
