-- uses: processed_pings
SELECT service_date, hour(ts)::INTEGER AS hour_of_day, line_code, status, line_name,
       count(*) AS pings, count(DISTINCT vehicle) AS vehicles, avg(speed_kmh) AS mean_speed_kmh
FROM processed_pings
LEFT JOIN (
    SELECT strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date, line_code, min(line_name) AS line_name
    FROM bus_lines GROUP BY ALL
) USING (service_date, line_code)
WHERE year(ts) IN (2019, 2020) AND month(ts) = 5 AND day(ts) IN (2, 7) AND hour(ts) IN (7, 8, 9)
GROUP BY ALL
