-- uses: stop_stays
SELECT service_date, stop_id, hour(ts)::INTEGER AS hour_of_day, count(*) AS stays,
       avg(date_diff('second', ts, left_ts)) AS mean_dwell_s, max(date_diff('second', ts, left_ts)) AS max_dwell_s
FROM stop_stays GROUP BY ALL
