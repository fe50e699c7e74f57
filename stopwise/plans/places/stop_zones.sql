-- uses: stop_registry, zone_borders
WITH inside AS (
    SELECT stop_id, zone_id, kind, zone_name
    FROM stop_registry JOIN zone_borders ON least(y1, y2) <= lat AND lat < greatest(y1, y2)
    WHERE lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) & 1 = 1
)
SELECT stop_id,
       min(zone_id) FILTER (kind = 'neighbourhood') AS neighbourhood_id,
       arg_min(zone_name, zone_id) FILTER (kind = 'neighbourhood') AS neighbourhood,
       min(zone_id) FILTER (kind = 'section') AS section_id,
       arg_min(zone_name, zone_id) FILTER (kind = 'section') AS section_name
FROM stop_registry LEFT JOIN inside USING (stop_id)
GROUP BY stop_id
