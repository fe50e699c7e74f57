-- uses: stop_events, zone_borders
WITH inside AS (
    SELECT zone_id, service_date, vehicle, lat, lon
    FROM (
        SELECT DISTINCT service_date, vehicle, lat, lon FROM stop_events
        WHERE service_date IN (DATE '2019-05-02', DATE '2020-05-07')
    )
    JOIN zone_borders ON least(y1, y2) <= lat AND lat < greatest(y1, y2)
    WHERE kind = 'neighbourhood' AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) & 1 = 1
)
SELECT zone_id, zone_name,
       count(DISTINCT vehicle) FILTER (service_date = DATE '2019-05-02') AS vehicles_before,
       count(DISTINCT vehicle) FILTER (service_date = DATE '2020-05-07') AS vehicles_after,
       vehicles_before - vehicles_after AS vehicles_lost
FROM zone_outlines LEFT JOIN inside USING (zone_id)
WHERE kind = 'neighbourhood'
GROUP BY zone_id, zone_name
