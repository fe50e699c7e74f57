-- uses: pings_per_vehicle
WITH extremes AS (
    SELECT 'most' AS extreme, * FROM pings_per_vehicle
    QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY ping_times DESC, line_code, vehicle) = 1
    UNION ALL
    SELECT 'fewest', * FROM pings_per_vehicle
    QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY ping_times, line_code, vehicle) = 1
)
SELECT service_date, extreme, (row_number() OVER trace)::INTEGER AS recency, line_code, line_name, vehicle, ts, lat,
       lon,
       date_diff('second', lead(ts) OVER trace, ts) AS gap_s
FROM extremes
JOIN trusted_pings USING (service_date, line_code, vehicle)
JOIN (SELECT line_code, min(line_name) AS line_name FROM bus_lines GROUP BY line_code) USING (line_code)
WINDOW trace AS (PARTITION BY service_date, extreme ORDER BY ts DESC, lat, lon)
