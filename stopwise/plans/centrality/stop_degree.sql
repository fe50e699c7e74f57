-- uses: next_stop_edges
SELECT *, out_degree + in_degree AS degree, row_number() OVER (ORDER BY degree DESC, stop_id) <= 10 AS in_top10
FROM (
    SELECT stop_id,
           (SELECT count(*) FROM next_stop_edges WHERE from_stop = stop_id) AS out_degree,
           (SELECT count(*) FROM next_stop_edges WHERE to_stop = stop_id) AS in_degree
    FROM stop_registry
)
