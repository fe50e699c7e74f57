-- uses: zone_outlines
SELECT zone_id, kind, zone_name, density, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT * EXCLUDE (outline), unnest(flatten(outline)) AS ring FROM zone_outlines)
)
