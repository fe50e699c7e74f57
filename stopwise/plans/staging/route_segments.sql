-- uses: route_points, daily_lines
SELECT DISTINCT service_date, line_code, direction, a.seq AS from_seq, b.seq AS to_seq,
       a.stop_id AS from_stop, a.stop_name AS from_name, b.stop_id AS to_stop, b.stop_name AS to_name,
       line_name, category, color, card_only, is_active
FROM route_points a
JOIN route_points b USING (service_date, line_code, direction)
JOIN daily_lines USING (service_date, line_code)
WHERE b.seq = a.seq + 1
