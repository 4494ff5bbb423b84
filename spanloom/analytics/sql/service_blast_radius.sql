WITH RECURSIVE edges AS (
    SELECT DISTINCT s.started::date AS edge_date, p.service_name, s.service_name AS downstream
    FROM stored_spans s JOIN stored_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    WHERE p.service_name <> s.service_name
), reach AS (
    SELECT *, 1 AS hops FROM edges
    UNION
    SELECT r.edge_date, r.service_name, e.downstream, hops + 1
    FROM reach r JOIN edges e ON e.edge_date = r.edge_date AND e.service_name = r.downstream
    WHERE hops < (SELECT count(DISTINCT downstream) FROM edges)
)
SELECT edge_date, service_name, downstream, min(hops) AS hops FROM reach WHERE service_name <> downstream GROUP BY ALL
