WITH boards AS (
    SELECT strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date, line_code, day_code, stop_id,
           count(DISTINCT due_time) AS departures, min(due_time) AS first_time, max(due_time) AS last_time,
           list_sort(list(DISTINCT TRY_CAST(due_time[:2] AS INTEGER) * 60 + TRY_CAST(due_time[4:] AS INTEGER))) AS times
    FROM line_timetable
    WHERE line_code <> '' AND day_code <> '' AND stop_id <> ''
        AND regexp_full_match(due_time, '([01]\d|2[0-3]):[0-5]\d')
    GROUP BY ALL
)
SELECT * EXCLUDE (times), (times[-1] - times[1]) / nullif(departures - 1, 0) AS mean_wait_minutes,
       list_max([times[i + 1] - times[i] FOR i IN range(1, departures)]) AS longest_wait_minutes
FROM boards
