-- uses: stop_stays, route_segments
SELECT service_date, hour(departed)::INTEGER AS hour_of_day, from_stop, to_stop, count(*) AS runs,
       min(taken) AS min_travel_s, avg(taken) AS mean_travel_s, max(taken) AS max_travel_s, median(taken) AS median_s
FROM (
    SELECT *, lag(stop_id) OVER run AS from_stop, stop_id AS to_stop, lag(left_ts) OVER run AS departed,
           date_diff('second', departed, ts) AS taken
    FROM stop_stays
    WINDOW run AS (PARTITION BY service_date, line_code, direction, vehicle ORDER BY ts, stop_id)
)
SEMI JOIN route_segments USING (service_date, line_code, direction, from_stop, to_stop)
WHERE taken BETWEEN 1 AND 1200
GROUP BY ALL
