WITH checked AS (
    SELECT strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date,
           try_strptime(ping_time, '%d/%m/%Y %H:%M:%S') AS ts,
           TRY_CAST(trim(lat, ' ') AS DOUBLE) AS y, TRY_CAST(trim(lon, ' ') AS DOUBLE) AS x,
           CASE WHEN coalesce(line_code, '') = '' THEN 'no_line'
                WHEN coalesce(vehicle, '') = '' THEN 'no_vehicle'
                WHEN (regexp_full_match(ping_time, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND year(ts) > 0)
                    IS NOT TRUE THEN 'bad_time'
                WHEN (regexp_full_match(lat, ' *-?\d+(\.\d+)? *') AND regexp_full_match(lon, ' *-?\d+(\.\d+)? *')
                    AND abs(y) <= 90 AND abs(x) <= 180 AND (x <> 0 OR y <> 0)) IS NOT TRUE THEN 'bad_position'
                WHEN ts::DATE = service_date THEN 'valid' ELSE 'other_day' END AS verdict
    FROM gps_pings
)
SELECT service_date, verdict, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY service_date) AS share
FROM checked GROUP BY service_date, verdict
