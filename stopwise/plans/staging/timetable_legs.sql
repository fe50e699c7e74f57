WITH calls AS (
    SELECT DISTINCT strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date,
           line_code, block_code, vehicle, due_time, nullif(stop_id, '') AS stop_id
    FROM vehicle_timetable
    WHERE line_code <> '' AND block_code <> '' AND vehicle <> ''
      AND regexp_full_match(due_time, '([01]\d|2[0-3]):[0-5]\d')
)
SELECT service_date, line_code, block_code, vehicle, (row_number() OVER duty)::INTEGER AS leg_no,
       due_time AS start_time, stop_id AS start_stop,
       lead(due_time) OVER duty AS end_time, lead(stop_id) OVER duty AS end_stop,
       date_diff('minute', (start_time || ':00')::TIME, (end_time || ':00')::TIME)::INTEGER AS minutes
FROM calls
WINDOW duty AS (PARTITION BY service_date, line_code, block_code, vehicle ORDER BY due_time, stop_id NULLS LAST)
