SELECT CAST(ts AS DATE) AS service_date, line_code, vehicle, ts, lat, lon
FROM (
    SELECT line_code, vehicle,
           try_strptime(ping_time, '%d/%m/%Y %H:%M:%S') AS ts,
           TRY_CAST(trim(lat, ' ') AS DOUBLE) + 0.0 AS lat,
           TRY_CAST(trim(lon, ' ') AS DOUBLE) + 0.0 AS lon
    FROM gps_pings raw
    WHERE line_code <> '' AND vehicle <> ''
      AND regexp_full_match(ping_time, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND regexp_full_match(raw.lat, ' *-?\d+(\.\d+)? *')
      AND regexp_full_match(raw.lon, ' *-?\d+(\.\d+)? *')
)
WHERE year(ts) > 0 AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
