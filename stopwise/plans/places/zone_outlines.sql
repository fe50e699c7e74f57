WITH texts AS (
    SELECT *, replace(replace(regexp_replace(regexp_replace(shape, '^\s*[A-Z]+\s*', ''),
               '([-0-9.eE+]+) +([-0-9.eE+]+)', '[\1,\2]', 'g'), '(', '['), ')', ']') AS nested,
           CASE WHEN json_valid(shape) THEN shape END AS geojson
    FROM zones
), coordinates AS (
    SELECT *, CASE WHEN regexp_matches(shape, '^\s*POLYGON\s*\(') THEN '[' || nested || ']'
                   WHEN regexp_matches(shape, '^\s*MULTIPOLYGON\s*\(') THEN nested
                   WHEN (geojson ->> 'type') = 'Polygon' THEN '[' || (geojson ->> 'coordinates') || ']'
                   WHEN (geojson ->> 'type') = 'MultiPolygon' THEN geojson ->> 'coordinates' END AS body
    FROM texts
), parsed AS (
    SELECT *, TRY_CAST(TRY_CAST(body AS JSON) AS DOUBLE[][][][]) AS outline FROM coordinates
)
SELECT zone_id, kind, zone_name, density, outline
FROM parsed
WHERE list_bool_and([len(ring) >= 4 AND ring[1] = ring[-1] FOR ring IN flatten(outline)])
