-- uses: stop_events
SELECT *, (sum(event_count) OVER (PARTITION BY service_date))::BIGINT AS day_events
FROM (SELECT service_date, line_code, vehicle, count(*) AS event_count FROM stop_events GROUP BY ALL)
