-- uses: stop_visits
WITH marked AS (
    SELECT *, coalesce(date_diff('second', lag(ts) OVER own, ts) > 300, true) AS begins,
           coalesce(date_diff('second', ts, lead(ts) OVER own) > 300, true) AS ends
    FROM (SELECT DISTINCT service_date, line_code, direction, stop_id, vehicle, ts FROM stop_visits)
    WINDOW own AS (PARTITION BY service_date, line_code, direction, stop_id, vehicle ORDER BY ts)
)
SELECT service_date, line_code, direction, stop_id, vehicle, a.ts, min(b.ts) AS left_ts
FROM marked a JOIN marked b USING (service_date, line_code, direction, stop_id, vehicle)
WHERE a.begins AND b.ends AND b.ts >= a.ts
GROUP BY ALL
