-- uses: terminal_times, moved_to_edges
WITH pairs AS (
    SELECT service_date, line_code, direction, vehicle, o.ts AS start_ts, min(d.ts) AS end_ts
    FROM terminal_times o
    JOIN terminal_times d USING (service_date, line_code, direction, vehicle)
    WHERE o.at_origin AND d.at_destination AND d.ts > o.ts
    GROUP BY ALL
), earliest AS (
    SELECT service_date, line_code, direction, vehicle, min(start_ts) AS start_ts, end_ts FROM pairs GROUP BY ALL
)
SELECT service_date, line_code, direction, vehicle, t.start_ts, t.end_ts,
       sum(seconds) / 60 AS minutes, sum(metres) / 1000 AS km, avg(speed_kmh) AS speed_kmh, count(*) + 1 AS event_count
FROM earliest t
JOIN moved_to_edges m USING (service_date, line_code, vehicle)
WHERE m.start_ts >= t.start_ts AND m.end_ts <= t.end_ts
GROUP BY service_date, line_code, direction, vehicle, t.start_ts, t.end_ts
HAVING sum(seconds) = date_diff('second', t.start_ts, t.end_ts) AND sum(metres) > 1000
