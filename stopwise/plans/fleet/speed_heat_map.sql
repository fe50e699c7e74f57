-- uses: moved_to_edges
WITH projected AS MATERIALIZED (
    SELECT row_number() OVER () AS point, service_date, vehicle, speed_kmh, 104000 * start_lon AS x,
           111000 * start_lat AS y
    FROM moved_to_edges WHERE speed_kmh IS NOT NULL
), nearest AS (
    SELECT *, floor(y / 262.5)::BIGINT + dr AS r, floor(x / (sqrt(3) * 175) - r / 2)::BIGINT + dq AS q
    FROM projected, range(2) a(dq), range(2) b(dr)
    QUALIFY row_number() OVER (
        PARTITION BY point ORDER BY pow(x - sqrt(3) * 175 * (q + r / 2), 2) + pow(y - 262.5 * r, 2), q, r
    ) = 1
)
SELECT service_date, q, r, count(*) AS moves, count(DISTINCT vehicle) AS vehicles, avg(speed_kmh) AS mean_speed_kmh
FROM nearest GROUP BY ALL
