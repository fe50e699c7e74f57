-- uses: scheduled_trips
SELECT *, count(*) OVER (PARTITION BY service_date, line_code, direction) AS direction_vehicles
FROM (SELECT service_date, line_code, direction, vehicle, count(*) AS trips FROM scheduled_trips GROUP BY ALL)
