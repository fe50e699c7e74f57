-- uses: route_paths, stop_visits
SELECT service_date, p.line_code, stop_id, hour_of_day, bool_or(step = 0) AS is_origin,
       count(DISTINCT vehicle) AS vehicles, count(DISTINCT (v.line_code, vehicle, ts, lat, lon)) AS event_count
FROM route_paths p JOIN stop_visits v USING (service_date, stop_id)
GROUP BY ALL
