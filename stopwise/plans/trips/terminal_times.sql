-- uses: route_endpoints, stop_visits
SELECT service_date, line_code, r.direction, vehicle, ts,
       bool_or(stop_id = origin_stop) AS at_origin, bool_or(stop_id = destination_stop) AS at_destination
FROM route_endpoints r
JOIN stop_visits USING (service_date, line_code)
WHERE stop_id IN (origin_stop, destination_stop)
GROUP BY ALL
