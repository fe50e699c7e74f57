-- uses: stop_zones, located_places
SELECT *, metres - min(metres) OVER (PARTITION BY place_id) <= 0.001 AS is_nearest
FROM (
    SELECT place_id, stop_id, neighbourhood_id,
       12742000 * asin(sqrt(pow(sin(radians(p.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.lon) / 2), 2))) AS metres
    FROM stop_registry s JOIN stop_zones USING (stop_id) JOIN located_places p USING (neighbourhood_id)
    WHERE kind = 'health_unit'
)
