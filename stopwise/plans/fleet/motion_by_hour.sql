-- uses: processed_pings
SELECT line_code, hour(ts)::INTEGER AS hour_of_day, count(*) AS pings, count(DISTINCT vehicle) AS vehicles,
       count(*) FILTER (status = 'STOPPED') / count(*) AS stopped_share,
       sum(speed_kmh * delta_s) / nullif(sum(delta_s), 0) AS travel_speed_kmh
FROM processed_pings GROUP BY 1, 2
