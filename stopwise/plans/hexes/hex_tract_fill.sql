-- uses: zone_borders, checked_zones
WITH cell_rows AS (
    SELECT *, 175 / sqrt(7) AS e,
           unnest(generate_series(floor(min_lat * 111000 / (1.5 * e))::BIGINT,
               ceil(max_lat * 111000 / (1.5 * e))::BIGINT)) AS r
    FROM checked_zones WHERE is_valid AND kind = 'tract'
), cells AS (
    SELECT zone_id, e, r, unnest(generate_series(floor(min_lon * 104000 / (sqrt(3) * e) - r / 2)::BIGINT,
                                                 ceil(max_lon * 104000 / (sqrt(3) * e) - r / 2)::BIGINT)) AS q
    FROM cell_rows
)
SELECT zone_id, q, r, coalesce(density, 0) AS density
FROM (SELECT *, sqrt(3) * e * (q + r / 2) / 104000 AS lon, 1.5 * e * r / 111000 AS lat FROM cells)
JOIN zone_borders USING (zone_id)
WHERE least(y1, y2) <= lat AND lat < greatest(y1, y2) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
GROUP BY ALL HAVING count(*) & 1 = 1
