-- uses: scheduled_trips
SELECT service_date, line_code, vehicle,
       (row_number() OVER (PARTITION BY service_date, line_code, vehicle
                           ORDER BY start_time, end_time, direction, block_code, start_stop))::INTEGER AS trip_no,
       direction, block_code, start_time, end_time, start_stop, end_stop
FROM scheduled_trips
