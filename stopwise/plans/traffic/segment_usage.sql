-- uses: route_segments, stop_visits
SELECT service_date, from_stop, to_stop, count(DISTINCT vehicle) AS vehicles, count(DISTINCT line_code) AS line_count
FROM route_segments JOIN stop_visits USING (service_date, line_code, direction)
WHERE stop_id = from_stop
GROUP BY ALL
