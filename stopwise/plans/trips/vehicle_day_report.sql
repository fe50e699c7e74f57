-- uses: processed_pings, stop_visits, scheduled_trips, observed_trips
SELECT service_date, line_code, vehicle, coalesce(n, 0) AS pings, first_ts, last_ts, median_gap_s,
       coalesce(metres, 0) / 1000 AS km, coalesce(stood, 0) AS event_count, coalesce(stops, 0) AS stops_visited,
       coalesce(due, 0) AS trips_scheduled, coalesce(run, 0) AS trips_observed, mean_trip_minutes
FROM (
    SELECT service_date, line_code, vehicle, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
           median(delta_s) AS median_gap_s, sum(delta_m) AS metres, count(*) FILTER (status = 'STOPPED') AS stood
    FROM processed_pings GROUP BY ALL
)
NATURAL FULL JOIN (SELECT service_date, line_code, vehicle, count(*) AS due FROM scheduled_trips GROUP BY ALL)
LEFT JOIN (
    SELECT service_date, line_code, vehicle, count(DISTINCT stop_id) AS stops FROM stop_visits GROUP BY ALL
) USING (service_date, line_code, vehicle)
LEFT JOIN (
    SELECT service_date, line_code, vehicle, count(*) AS run, avg(minutes) AS mean_trip_minutes
    FROM observed_trips GROUP BY ALL
) USING (service_date, line_code, vehicle)
