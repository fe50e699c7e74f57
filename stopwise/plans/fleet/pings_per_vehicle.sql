-- uses: trusted_pings
SELECT *, row_number() OVER (PARTITION BY service_date ORDER BY ping_times DESC, line_code, vehicle) <= 10 AS in_top10,
       row_number() OVER (PARTITION BY service_date ORDER BY ping_times, line_code, vehicle) <= 10 AS in_bottom10
FROM (
    SELECT service_date, line_code, vehicle, count(DISTINCT ts) AS ping_times
    FROM trusted_pings SEMI JOIN bus_lines USING (line_code) GROUP BY ALL
)
