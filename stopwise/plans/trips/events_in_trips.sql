-- uses: scheduled_trips, stop_events
SELECT t.service_date, t.line_code, direction, t.vehicle, block_code, start_time, start_stop, end_time,
       count(ts) AS event_count, count(ts) FILTER (ts >= opens AND ts < closes) AS strict_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT *, service_date + (start_time || ':00')::TIME AS opens, service_date + (end_time || ':00')::TIME AS closes
    FROM scheduled_trips
) t
LEFT JOIN stop_events e ON e.service_date = t.service_date AND e.line_code = t.line_code AND e.vehicle = t.vehicle
    AND ts BETWEEN opens - INTERVAL 300 SECOND AND closes + INTERVAL 300 SECOND
GROUP BY ALL
