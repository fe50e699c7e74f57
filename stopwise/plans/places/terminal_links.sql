-- uses: stop_registry
SELECT stop_id, place_id, stop_name, place_name AS terminal_name
FROM stop_registry JOIN places ON contains(stop_name, stop_alias)
WHERE kind = 'terminal' AND stop_alias <> ''
