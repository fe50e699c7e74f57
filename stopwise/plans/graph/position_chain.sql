-- uses: processed_pings
SELECT service_date, line_code, vehicle,
       row_number() OVER (PARTITION BY service_date, line_code, vehicle ORDER BY ts, lat, lon)::INTEGER AS step,
       prev_ts AS from_ts, prev_lat AS from_lat, prev_lon AS from_lon, ts AS to_ts, lat AS to_lat, lon AS to_lon,
       delta_s AS seconds, delta_m AS metres
FROM processed_pings
WHERE prev_ts IS NOT NULL
