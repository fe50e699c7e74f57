-- uses: stop_visits
SELECT *, (sum(visits) OVER (PARTITION BY service_date, hour_of_day, line_code, direction))::BIGINT AS direction_visits
FROM (SELECT service_date, hour_of_day, line_code, direction, stop_id, count(*) AS visits FROM stop_visits GROUP BY ALL)
