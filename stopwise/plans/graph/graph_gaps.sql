-- uses: labelled_network_edges
WITH expected(label, edge_type) AS (
    VALUES ('Line', 'EXISTS_LINE'), ('Line', 'HAS_TRIP'), ('Direction', 'STARTS_ON_POINT'),
           ('Direction', 'ENDS_ON_POINT'), ('Direction', 'HAS_SCHEDULE_AT'), ('BusStop', 'NEXT_STOP'),
           ('Vehicle', 'HAS_VEHICLE_SCHEDULED')
), touched(edge_type, label, vertex_id) AS (
    SELECT edge_type, src_label, src_id FROM labelled_network_edges
    UNION SELECT edge_type, dst_label, dst_id FROM labelled_network_edges
)
SELECT label, vertex_id, first_date, caption, edge_type
FROM graph_vertices JOIN expected USING (label)
ANTI JOIN touched USING (edge_type, label, vertex_id)
