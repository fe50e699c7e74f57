-- uses: next_stop_edges
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT from_stop, to_stop,
           1 / (count(*) OVER (PARTITION BY from_stop) + count(*) OVER () / (SELECT count(*) FROM stop_registry))
               AS share
    FROM (SELECT DISTINCT from_stop, to_stop FROM next_stop_edges)
    UNION ALL SELECT stop_id, stop_id, 0 FROM stop_registry
), scores(step, stop_id, score) AS (
    SELECT 0, stop_id, 0.15::DOUBLE FROM stop_registry
    UNION ALL
    SELECT step + 1, to_stop, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN shares ON from_stop = stop_id WHERE step < 20 GROUP BY step, to_stop
)
SELECT stop_id, score FROM scores WHERE step = 20
