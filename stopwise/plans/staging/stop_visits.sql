-- uses: stop_events, scheduled_trips, line_stops
SELECT service_date, line_code, vehicle, ts, e.lat, e.lon, direction, stop_id, hour_of_day,
       min(12742000 * asin(sqrt(pow(sin(radians(s.lat - e.lat) / 2), 2)
           + cos(radians(e.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - e.lon) / 2), 2)))) AS distance_m
FROM stop_events e
JOIN scheduled_trips USING (service_date, line_code, vehicle)
JOIN line_stops s USING (service_date, line_code, direction)
WHERE event_time >= start_time || ':00' AND event_time < end_time || ':00'
GROUP BY ALL
HAVING distance_m < 60
