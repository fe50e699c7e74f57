WITH numbers AS (
    SELECT unnest(['trip_id', 'from_station_id', 'to_station_id', 'trip_seconds']) AS column_name,
           unnest([trip_id, from_station_id, to_station_id, trip_seconds])::DOUBLE AS v
    FROM bike_trips
), texts AS (
    SELECT column_name, v, count(v) AS copies
    FROM (SELECT unnest(['user_type', 'file_name']) AS column_name, unnest([user_type, file_name]) AS v FROM bike_trips)
    GROUP BY ALL
), measured AS (
    SELECT column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
               max(v) AS max_value
    FROM numbers GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, sum(copies)::BIGINT AS value_count, nullif(count(v), 0) AS distinct_count,
           first(v ORDER BY copies DESC, v) AS top_value, nullif(max(copies), 0) AS top_count
    FROM texts GROUP BY column_name
)
SELECT * REPLACE (coalesce(value_count, 0) AS value_count)
FROM unnest(['trip_id', 'from_station_id', 'to_station_id', 'trip_seconds', 'user_type', 'file_name']) c(column_name)
LEFT JOIN measured USING (column_name)
