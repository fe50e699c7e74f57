-- uses: moved_to_edges, typed_places
WITH near AS (
    SELECT place_id, service_date, hour(start_ts)::INTEGER AS hour_of_day, vehicle,
           round(speed_kmh * 100)::BIGINT AS hundredths
    FROM (SELECT *, start_lat AS lat, start_lon AS lon FROM moved_to_edges) m
    JOIN typed_places p ON m.lat BETWEEN p.lat - 0.014 AND p.lat + 0.014
    WHERE kind = 'terminal' AND 12742000 * asin(sqrt(pow(sin(radians(p.lat - m.lat) / 2), 2)
           + cos(radians(m.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - m.lon) / 2), 2))) < 1500
), hourly AS (
    SELECT place_id, service_date, hour_of_day, count(*) AS moves, count(DISTINCT vehicle) AS vehicles,
           sum(hundredths) AS total, 100 * count(hundredths) AS divisor,
           total // divisor AS whole, 2 * (total - whole * divisor) AS twice_rest
    FROM near GROUP BY place_id, service_date, hour_of_day
)
SELECT place_id, service_date, hour_of_day, moves, vehicles,
       (whole + (twice_rest > divisor OR twice_rest = divisor AND whole & 1 = 1)::INTEGER)::BIGINT AS mean_speed_kmh,
       day_vehicles
FROM hourly
JOIN (SELECT place_id, service_date, count(DISTINCT vehicle) AS day_vehicles FROM near GROUP BY ALL)
    USING (place_id, service_date)
