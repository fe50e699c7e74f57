-- uses: next_stop_edges
SELECT *, count(*) OVER (PARTITION BY from_name, to_name) AS line_count
FROM (
    SELECT DISTINCT a.stop_name AS from_name, b.stop_name AS to_name, line_code
    FROM next_stop_edges JOIN stop_registry a ON a.stop_id = from_stop JOIN stop_registry b ON b.stop_id = to_stop
    WHERE a.stop_name IS NOT NULL AND b.stop_name IS NOT NULL
)
