-- uses: terminal_times, moved_to_edges
WITH paths AS (
    SELECT service_date, line_code, direction, vehicle, o.ts AS left_at, d.ts AS arrived_at,
           sum(seconds) AS total, list(end_ts ORDER BY end_ts) AS passed
    FROM terminal_times o
    JOIN terminal_times d USING (service_date, line_code, direction, vehicle)
    JOIN moved_to_edges USING (service_date, line_code, vehicle)
    WHERE o.at_origin AND d.at_destination AND d.ts > o.ts AND hour(o.ts) = hour(d.ts)
      AND start_ts >= o.ts AND end_ts <= d.ts
    GROUP BY ALL
    HAVING total = date_diff('second', left_at, arrived_at)
), nodes AS (
    SELECT *, unnest([left_at] || passed) AS ts, unnest(range(len(passed) + 1))::INTEGER AS step
    FROM (
        FROM paths
        QUALIFY row_number() OVER (
            PARTITION BY service_date, line_code, direction, hour(left_at) ORDER BY total, left_at, vehicle
        ) = 1
    )
)
SELECT service_date, line_code, direction, hour(ts)::INTEGER AS hour_of_day, step, vehicle, ts,
       date_diff('second', left_at, ts) AS cost_s
FROM nodes
