-- uses: moved_to_edges
SELECT service_date, vehicles, count(DISTINCT vehicle) AS moved_vehicles, avg(speed_kmh) AS mean_speed_kmh
FROM (SELECT service_date, count(DISTINCT vehicle) AS vehicles FROM stop_events GROUP BY service_date)
LEFT JOIN moved_to_edges USING (service_date)
GROUP BY ALL
