-- uses: next_stop_edges
WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_stop AS a, to_stop AS b FROM next_stop_edges UNION SELECT to_stop, from_stop FROM next_stop_edges
), reach(stop_id, other) AS (
    SELECT stop_id, stop_id FROM stop_registry
    UNION SELECT stop_id, b FROM reach JOIN links ON a = other
)
SELECT stop_id, min(other) AS first_stop, count(*) AS stops FROM reach GROUP BY stop_id
