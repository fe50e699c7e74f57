-- uses: stop_visits, next_stop_edges
SELECT service_date, hour_of_day, from_stop, to_stop,
       count(DISTINCT (v.line_code, vehicle, ts, lat, lon)) AS event_count,
       count(DISTINCT (e.line_code, direction)) AS edge_count,
       count(*) AS weight, count(*) FILTER (v.line_code = e.line_code) AS same_line_weight
FROM (SELECT DISTINCT * EXCLUDE (direction, distance_m) FROM stop_visits) v
JOIN next_stop_edges e ON from_stop = stop_id
GROUP BY ALL
