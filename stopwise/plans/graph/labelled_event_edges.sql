-- uses: graph_vertices, stop_visits, moved_to_edges
WITH named(edge_type, src_label, src_id, dst_label, dst_id, qualifier) AS (
    SELECT 'EXISTS_STOP', 'Hour', strftime(ts, '%Y-%m-%d %H'), 'StopEvent', concat_ws('|', line_code, vehicle, ts), ''
    FROM stop_events
    UNION SELECT 'STOPPED_AT', 'Vehicle', vehicle, 'StopEvent', concat_ws('|', line_code, vehicle, ts), ''
        FROM stop_events
    UNION SELECT 'HAS_VEHICLE', 'Line', line_code, 'Vehicle', vehicle, '' FROM stop_events
    UNION SELECT 'EVENT_STOP', 'StopEvent', concat_ws('|', line_code, vehicle, ts), 'BusStop', stop_id, direction
          FROM stop_visits
    UNION SELECT 'MOVED_TO', 'StopEvent', concat_ws('|', line_code, vehicle, start_ts),
                 'StopEvent', concat_ws('|', line_code, vehicle, end_ts), ''
          FROM moved_to_edges
)
SELECT * FROM named
SEMI JOIN graph_vertices s ON s.label = src_label AND s.vertex_id = src_id
SEMI JOIN graph_vertices d ON d.label = dst_label AND d.vertex_id = dst_id
