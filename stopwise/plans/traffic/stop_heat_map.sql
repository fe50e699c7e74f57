-- uses: stop_visits, stop_registry
SELECT service_date, stop_id, stop_name, lat, lon, vehicles, vehicles / sum(vehicles) OVER same_day AS weight,
       median(lat) OVER same_day AS centre_lat, median(lon) OVER same_day AS centre_lon
FROM (SELECT service_date, stop_id, count(DISTINCT vehicle) AS vehicles FROM stop_visits GROUP BY ALL)
JOIN stop_registry USING (stop_id)
WINDOW same_day AS (PARTITION BY service_date)
