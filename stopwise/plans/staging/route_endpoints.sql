-- uses: route_points, daily_lines
WITH bounded AS (
    SELECT *, min(seq) OVER route AS lowest, max(seq) OVER route AS highest
    FROM route_points
    SEMI JOIN (FROM daily_lines WHERE is_active) USING (service_date, line_code)
    WINDOW route AS (PARTITION BY service_date, line_code, direction)
)
SELECT DISTINCT service_date, line_code, direction, a.stop_id AS origin_stop, a.stop_name AS origin_name,
       b.stop_id AS destination_stop, b.stop_name AS destination_name
FROM bounded a
JOIN bounded b USING (service_date, line_code, direction)
WHERE a.seq = a.lowest AND b.seq = b.highest
