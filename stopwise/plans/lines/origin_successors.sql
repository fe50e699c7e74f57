-- uses: route_endpoints, next_stop_edges
SELECT o.*, to_stop AS next_stop, stop_name AS next_name, count(*) AS edge_count,
       bool_or(e.line_code = o.line_code AND e.direction = o.direction) AS on_own_route
FROM (SELECT DISTINCT service_date, line_code, direction, origin_stop FROM route_endpoints) o
JOIN next_stop_edges e ON from_stop = origin_stop
JOIN stop_registry ON stop_id = to_stop
GROUP BY ALL
