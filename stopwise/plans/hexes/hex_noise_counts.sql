-- uses: map_point_cells
SELECT *, [centre_lon + 175 * sin(radians(60 * i)) / 104000 FOR i IN range(6)] AS corner_lons,
       [centre_lat + 175 * cos(radians(60 * i)) / 111000 FOR i IN range(6)] AS corner_lats
FROM (SELECT q, r, count(*) AS reports, centre_lon, centre_lat FROM map_point_cells WHERE layer = 'noise' GROUP BY ALL)
