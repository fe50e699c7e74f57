-- uses: typed_places, zone_borders
WITH inside AS (
    SELECT place_id, zone_id, z.kind AS zone_kind, zone_name
    FROM typed_places JOIN zone_borders z ON least(y1, y2) <= lat AND lat < greatest(y1, y2)
    WHERE lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) & 1 = 1
), chosen AS (
    SELECT place_id, zone_kind, min(zone_id) AS id, arg_min(zone_name, zone_id) AS official FROM inside GROUP BY ALL
)
SELECT p.place_id, kind, trim(place_name, ' ') AS place_name, trim(address, ' ') AS address, lat, lon,
       n.id AS neighbourhood_id, coalesce(n.official, trim(p.neighbourhood, ' ')) AS neighbourhood,
       s.id AS section_id, coalesce(s.official, trim(p.section_name, ' ')) AS section_name
FROM typed_places p
LEFT JOIN chosen n ON n.place_id = p.place_id AND n.zone_kind = 'neighbourhood'
LEFT JOIN chosen s ON s.place_id = p.place_id AND s.zone_kind = 'section'
