-- uses: next_stop_edges
SELECT DISTINCT centre_stop, near_stop, line_code, near_name, round(apart / 1000, 2) AS km
FROM (
    SELECT c.stop_id AS centre_stop, n.stop_id AS near_stop, n.stop_name AS near_name,
       12742000 * asin(sqrt(pow(sin(radians(n.lat - c.lat) / 2), 2)
           + cos(radians(c.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - c.lon) / 2), 2))) AS apart
    FROM stop_registry c JOIN stop_registry n ON n.lat BETWEEN c.lat - 0.005 AND c.lat + 0.005
)
JOIN next_stop_edges ON from_stop = near_stop
WHERE apart <= 500
