SELECT CASE grouping(service, span_name) WHEN 0 THEN 'operation' WHEN 1 THEN 'service' ELSE 'total' END AS grain,
    coalesce(service, '*') AS service_name, coalesce(span_name, '*') AS span_name,
    count(*) AS span_count, avg(duration_us) AS mean_us, quantile_disc(duration_us, 0.5) AS p50_us,
    quantile_disc(duration_us, 0.95) AS p95_us, quantile_disc(duration_us, 0.99) AS p99_us, max(duration_us) AS max_us
FROM stored_spans
WHERE duration_us >= 0
GROUP BY ROLLUP (service, span_name)
HAVING count(*) > 0
