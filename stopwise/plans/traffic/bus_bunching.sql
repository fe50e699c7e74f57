-- uses: stop_visits
WITH arrived AS (
    FROM (SELECT DISTINCT service_date, line_code, direction, stop_id, vehicle, ts FROM stop_visits)
    QUALIFY coalesce(date_diff('second',
        lag(ts) OVER (PARTITION BY service_date, line_code, direction, stop_id, vehicle ORDER BY ts), ts) > 300, true)
), spaced AS (
    SELECT *, date_diff('second', lag(ts) OVER queue, ts) AS headway, lag(vehicle) OVER queue AS ahead
    FROM arrived
    WINDOW queue AS (PARTITION BY service_date, line_code, direction, stop_id ORDER BY ts, vehicle)
)
SELECT service_date, line_code, direction, stop_id, count(*) AS arrivals, min(headway) AS min_headway_s,
       median_headway_s,
       count(*) FILTER (ahead <> vehicle AND headway < median_headway_s / 4) AS bunched
FROM (
    SELECT *, median(headway::DOUBLE) OVER (PARTITION BY service_date, line_code, direction, stop_id)
           AS median_headway_s
    FROM spaced
)
GROUP BY ALL
