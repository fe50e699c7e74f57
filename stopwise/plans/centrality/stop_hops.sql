-- uses: next_stop_edges
WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_stop AS a, to_stop AS b FROM next_stop_edges UNION SELECT to_stop, from_stop FROM next_stop_edges
), reach(stop_id, other, hops) USING KEY (stop_id, other) AS (
    SELECT stop_id, stop_id, 0 FROM stop_registry
    UNION
    SELECT DISTINCT reach.stop_id, b, reach.hops + 1
    FROM reach JOIN links ON a = reach.other
    ANTI JOIN recurring.reach AS known ON known.stop_id = reach.stop_id AND known.other = b
)
SELECT stop_id, other, hops FROM reach
