WITH rides AS (
    SELECT user_type, trip_seconds AS s FROM bike_trips
    WHERE user_type IS DISTINCT FROM 'Dependent' AND from_station_id = to_station_id AND trip_seconds IS NOT NULL
), kept AS (
    SELECT 'below_p95' AS cut, 10 AS bins, * FROM rides WHERE s < (SELECT round(quantile_cont(s, 0.95), 6) FROM rides)
    UNION ALL SELECT 'below_30', 20, * FROM rides WHERE s < 1800
    UNION ALL SELECT 'from_3_to_30', 20, * FROM rides WHERE s > 180 AND s < 1800
), binned AS (
    SELECT *, min(s) OVER own AS lo, max(s) OVER own AS hi,
           CASE WHEN hi = lo THEN 0 ELSE least(bins * (s - lo) // (hi - lo), bins - 1) END::INTEGER AS bin_no
    FROM kept WHERE user_type IS NOT NULL
    WINDOW own AS (PARTITION BY cut, user_type)
)
SELECT cut, user_type, bin_no, (lo + bin_no * (hi - lo) / bins) / 60 AS from_minutes,
       (lo + (bin_no + 1) * (hi - lo) / bins) / 60 AS to_minutes, count(*) AS trips
FROM binned GROUP BY ALL
