-- uses: stop_registry, typed_places
SELECT stop_id, place_id,
       12742000 * asin(sqrt(pow(sin(radians(p.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.lon) / 2), 2))) AS metres
FROM stop_registry s JOIN typed_places p ON p.lat BETWEEN s.lat - 0.02 AND s.lat + 0.02
WHERE kind = 'health_unit' AND metres < 2000
