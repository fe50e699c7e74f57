-- uses: processed_pings, stop_events
WITH spans AS (
    SELECT s.service_date, s.line_code, s.vehicle, s.ts AS start_ts, n.ts AS end_ts
    FROM (SELECT DISTINCT service_date, line_code, vehicle, ts FROM stop_events) s
    ASOF JOIN stop_events n ON n.service_date = s.service_date AND n.vehicle = s.vehicle AND s.ts < n.ts
)
SELECT service_date, line_code, vehicle, start_ts, end_ts, date_diff('second', start_ts, end_ts) AS seconds,
       sum(coalesce(delta_m, 0)) AS metres, round(avg(speed_kmh), 2) AS speed_kmh
FROM spans
JOIN processed_pings USING (service_date, line_code, vehicle)
WHERE ts BETWEEN start_ts AND end_ts
GROUP BY ALL
