-- uses: stop_visits
SELECT stop_id, 0.15 + 0.85 * sum(0.15 / stops) AS score
FROM (
    SELECT stop_id, count(*) OVER (PARTITION BY line_code, vehicle, ts) AS stops
    FROM (SELECT DISTINCT line_code, vehicle, ts, stop_id FROM stop_visits)
)
GROUP BY stop_id
