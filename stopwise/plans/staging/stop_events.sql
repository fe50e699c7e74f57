-- uses: processed_pings
SELECT service_date, line_code, vehicle, ts, lat, lon,
       hour(ts)::INTEGER AS hour_of_day, strftime(ts, '%H:%M:%S') AS event_time
FROM processed_pings
WHERE status = 'STOPPED'
