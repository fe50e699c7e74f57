-- uses: daily_lines
SELECT DISTINCT service_date, line_code, direction, stop_id, stop_name, stop_type,
       CASE WHEN readable THEN y END AS lat, CASE WHEN readable THEN x END AS lon
FROM (
    SELECT *, strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date,
           TRY_CAST(trim(lat, ' ') AS DOUBLE) + 0.0 AS y, TRY_CAST(trim(lon, ' ') AS DOUBLE) + 0.0 AS x,
           regexp_full_match(lat, ' *-?\d+(\.\d+)? *') AND regexp_full_match(lon, ' *-?\d+(\.\d+)? *')
               AND abs(y) <= 90 AND abs(x) <= 180 AND (x <> 0 OR y <> 0) AS readable
    FROM line_points
    WHERE line_code <> '' AND direction <> '' AND stop_id <> ''
)
SEMI JOIN (FROM daily_lines WHERE is_active) USING (service_date, line_code)
