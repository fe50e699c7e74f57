-- uses: stop_events
SELECT *, row_number() OVER (PARTITION BY service_date ORDER BY vehicles DESC, line_code) <= 10 AS in_top10
FROM (SELECT service_date, line_code, count(DISTINCT vehicle) AS vehicles FROM stop_events GROUP BY ALL)
