-- uses: stop_moves, stop_events
SELECT m.service_date, m.line_code, m.vehicle, start_ts, end_ts, e.lat AS start_lat, e.lon AS start_lon,
       seconds, metres, speed_kmh
FROM stop_moves m
JOIN stop_events e ON e.line_code = m.line_code AND e.vehicle = m.vehicle AND e.ts = start_ts
WHERE seconds <= 1200
  AND EXISTS (FROM stop_events n WHERE n.line_code = m.line_code AND n.vehicle = m.vehicle AND n.ts = end_ts)
QUALIFY row_number() OVER (PARTITION BY m.line_code, m.vehicle, start_ts ORDER BY e.lat, e.lon) = 1
