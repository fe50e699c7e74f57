-- uses: stop_degree, hourly_snapshot_graph
SELECT stop_id, service_date, hour_of_day, stop_name, sum(weight)::BIGINT AS centrality
FROM (FROM stop_degree ORDER BY degree DESC, stop_id LIMIT 3)
JOIN stop_registry USING (stop_id)
JOIN hourly_snapshot_graph ON from_stop = stop_id
WHERE hour_of_day BETWEEN 6 AND 23
GROUP BY ALL
