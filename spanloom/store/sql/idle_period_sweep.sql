WITH numbered AS (
    SELECT idle_seconds, trace_id,
        count(*) FILTER (pause_us > idle_seconds * 1000000)
            OVER (PARTITION BY idle_seconds, trace_id ORDER BY arrival_ts) AS fragment_no
    FROM (SELECT *, unnest([1, 5, 10, 30, 60, 300]) AS idle_seconds FROM span_pauses)
)
SELECT idle_seconds, count(DISTINCT trace_id) AS traces, count(DISTINCT (trace_id, fragment_no)) AS fragments,
    count(DISTINCT trace_id) FILTER (fragment_no > 0) AS split_traces,
    count(*) FILTER (fragment_no > 0) AS straggler_rows
FROM numbered
GROUP BY idle_seconds
