-- uses: graph_vertices
SELECT coalesce(in_year, 'all') AS period, coalesce(of_label, 'all') AS label, count(*) AS vertices
FROM (SELECT coalesce(first_date::VARCHAR, vertex_id)[:4] AS in_year, label AS of_label FROM graph_vertices)
GROUP BY CUBE (in_year, of_label)
HAVING count(*) > 0
