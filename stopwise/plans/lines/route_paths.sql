-- uses: route_points, daily_lines
SELECT DISTINCT service_date, line_code, direction, seq - min(seq) OVER route AS step, stop_id,
       max(seq) OVER route - min(seq) OVER route AS last_step
FROM route_points
SEMI JOIN (FROM daily_lines WHERE is_active) USING (service_date, line_code)
WINDOW route AS (PARTITION BY service_date, line_code, direction)
QUALIFY count(DISTINCT seq) OVER route = last_step + 1
