-- uses: zone_outlines
SELECT z.zone_id, z.kind, z.zone_name, outline IS NOT NULL AS is_valid,
       len(outline)::INTEGER AS polygons, (len(flatten(outline)) - len(outline))::INTEGER AS holes,
       len(corners)::INTEGER AS points,
       list_min([p[1] FOR p IN corners]) AS min_lon, list_min([p[2] FOR p IN corners]) AS min_lat,
       list_max([p[1] FOR p IN corners]) AS max_lon, list_max([p[2] FOR p IN corners]) AS max_lat
FROM zones z
LEFT JOIN (SELECT zone_id, outline, flatten(flatten(outline)) AS corners FROM zone_outlines) USING (zone_id)
