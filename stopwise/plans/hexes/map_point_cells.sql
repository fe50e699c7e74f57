WITH projected AS MATERIALIZED (
    SELECT row_number() OVER () AS point, layer, elevation, 104000 * lon AS x, 111000 * lat AS y
    FROM map_points WHERE isfinite(lon) AND isfinite(lat)
), nearest AS (
    SELECT *, floor(y / 262.5)::BIGINT + dr AS r, floor(x / (sqrt(3) * 175) - r / 2)::BIGINT + dq AS q
    FROM projected, range(2) a(dq), range(2) b(dr)
    QUALIFY row_number() OVER (
        PARTITION BY point ORDER BY pow(x - sqrt(3) * 175 * (q + r / 2), 2) + pow(y - 262.5 * r, 2), q, r
    ) = 1
)
SELECT layer, elevation, q, r, sqrt(3) * 175 * (q + r / 2) / 104000 AS centre_lon, 262.5 * r / 111000 AS centre_lat
FROM nearest
