-- uses: trusted_pings
SELECT *, date_diff('second', prev_ts, ts) AS delta_s,
       12742000 * asin(sqrt(pow(sin(radians(lat - prev_lat) / 2), 2)
           + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2))) AS delta_m,
       3.6 * delta_m / nullif(delta_s, 0) AS speed_kmh,
       CASE WHEN speed_kmh > 15 THEN 'MOVING' ELSE 'STOPPED' END AS status
FROM (
    SELECT *, lag(ts) OVER track AS prev_ts, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon
    FROM trusted_pings
    WINDOW track AS (PARTITION BY service_date, line_code, vehicle ORDER BY ts, lat, lon)
)
