SELECT *, row_number() OVER (PARTITION BY service_date ORDER BY stop_count DESC, line_code) <= 20 AS in_top20
FROM (
    SELECT service_date, line_code, min(line_name) AS line_name, count(DISTINCT nullif(stop_id, '')) AS stop_count
    FROM (SELECT *, strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date FROM line_points)
    JOIN (SELECT *, strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date FROM bus_lines)
        USING (service_date, line_code)
    WHERE line_code <> ''
    GROUP BY ALL
)
