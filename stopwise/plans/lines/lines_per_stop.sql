-- uses: next_stop_edges
SELECT stop_name, list(DISTINCT line_code ORDER BY line_code) AS line_codes, count(DISTINCT line_code) AS line_count
FROM next_stop_edges JOIN stop_registry ON stop_id IN (from_stop, to_stop)
WHERE stop_name IS NOT NULL
GROUP BY stop_name
HAVING bool_or(stop_id = from_stop)
