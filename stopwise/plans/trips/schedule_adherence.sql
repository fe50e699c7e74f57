-- uses: observed_trips, scheduled_trips
SELECT service_date, line_code, direction, vehicle, start_ts, end_ts,
       service_date + (end_time || ':00')::TIME AS due_ts, date_diff('second', due_ts, end_ts) AS delay_s
FROM observed_trips LEFT JOIN scheduled_trips USING (service_date, line_code, direction, vehicle)
QUALIFY row_number() OVER (PARTITION BY line_code, direction, vehicle, start_ts ORDER BY abs(delay_s), due_ts) = 1
