-- uses: stop_events, stop_registry
SELECT line_code, vehicle, ts, e.lat, e.lon, stop_id,
       12742000 * asin(sqrt(pow(sin(radians(s.lat - e.lat) / 2), 2)
           + cos(radians(e.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - e.lon) / 2), 2))) AS metres
FROM stop_events e JOIN stop_registry s ON e.lat BETWEEN s.lat - 0.0001 AND s.lat + 0.0001
WHERE metres <= 10
