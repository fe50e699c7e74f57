SELECT * EXCLUDE (x, y, readable) REPLACE (CASE WHEN readable THEN y END AS lat, CASE WHEN readable THEN x END AS lon)
FROM (
    SELECT *, TRY_CAST(trim(lat, ' ') AS DOUBLE) AS y, TRY_CAST(trim(lon, ' ') AS DOUBLE) AS x,
           regexp_full_match(lat, ' *-?\d+(\.\d+)? *') AND regexp_full_match(lon, ' *-?\d+(\.\d+)? *')
               AND abs(y) <= 90 AND abs(x) <= 180 AND (x <> 0 OR y <> 0) AS readable
    FROM places
)
