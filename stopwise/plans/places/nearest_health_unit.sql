-- uses: stop_zones, located_places
WITH pairs AS (
    SELECT stop_id, place_id, stop_name, z.section_id,
       12742000 * asin(sqrt(pow(sin(radians(p.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.lon) / 2), 2))) AS metres
    FROM stop_registry s JOIN stop_zones z USING (stop_id) JOIN located_places p ON kind = 'health_unit'
    WHERE stop_name IS NOT NULL AND z.neighbourhood_id IS NOT NULL AND p.neighbourhood_id IS NOT NULL
)
SELECT 'name' AS scope, * EXCLUDE (section_id) FROM pairs
QUALIFY metres - min(metres) OVER (PARTITION BY stop_name) <= 0.001
UNION ALL
SELECT 'section_and_name', * EXCLUDE (section_id) FROM pairs WHERE section_id IS NOT NULL
QUALIFY metres - min(metres) OVER (PARTITION BY section_id, stop_name) <= 0.001
