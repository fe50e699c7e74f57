-- uses: route_endpoints
WITH calls AS (
    SELECT DISTINCT strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date,
           line_code, block_code, vehicle, due_time, nullif(stop_id, '') AS stop_id
    FROM vehicle_timetable
    WHERE line_code <> '' AND block_code <> '' AND vehicle <> ''
      AND regexp_full_match(due_time, '([01]\d|2[0-3]):[0-5]\d')
), legs AS (
    SELECT service_date, line_code, block_code, vehicle, due_time AS start_time, stop_id AS start_stop,
           lead(due_time) OVER duty AS end_time, lead(stop_id) OVER duty AS end_stop
    FROM calls
    WINDOW duty AS (PARTITION BY service_date, line_code, block_code, vehicle ORDER BY due_time, stop_id NULLS LAST)
)
SELECT DISTINCT service_date, line_code, direction, vehicle, block_code, start_time, start_stop, end_time, end_stop
FROM legs
JOIN route_endpoints USING (service_date, line_code)
WHERE origin_stop = start_stop AND destination_stop = end_stop
