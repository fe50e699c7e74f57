-- uses: route_endpoints, stop_registry
SELECT e.line_code, e.destination_stop AS stop_id,
       count(*) FILTER (s.line_code = e.line_code) > 0 AS turns_here,
       count(DISTINCT s.line_code) FILTER (s.line_code <> e.line_code) AS other_lines
FROM route_endpoints e
JOIN stop_registry ON stop_id = e.destination_stop
LEFT JOIN route_endpoints s ON s.origin_stop = e.destination_stop
GROUP BY ALL
