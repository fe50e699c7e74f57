-- uses: stop_registry, next_stop_edges
WITH centres AS (
    SELECT DISTINCT lon, lat FROM map_points WHERE layer = 'noise' AND abs(lon) <= 180 AND abs(lat) <= 90
), near AS (
    SELECT c.lon, c.lat, stop_id, 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(s.lat - c.lat) / 2) ** 2
        + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(s.lon - c.lon) / 2) ** 2
    ))) AS distance
    FROM centres c, stop_registry s
    WHERE distance <= 500
), served AS (
    SELECT lon, lat, list_sort(list(DISTINCT stop_id)) AS stops, list_sort(list(DISTINCT line_code)) AS lines,
           round(min(distance) / 1000, 2) AS nearest_km
    FROM near JOIN (SELECT unnest([from_stop, to_stop]) AS stop_id, line_code FROM next_stop_edges) USING (stop_id)
    GROUP BY lon, lat
)
SELECT lon, lat, coalesce(stops, []) AS stop_ids, coalesce(lines, []) AS line_codes,
       len(stop_ids) AS stop_count, len(line_codes) AS line_count, nearest_km
FROM centres LEFT JOIN served USING (lon, lat)
