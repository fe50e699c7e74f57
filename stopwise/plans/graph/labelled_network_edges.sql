-- uses: graph_vertices, line_stops, next_stop_edges
WITH schedules AS (
    SELECT *, concat_ws('|', service_date, line_code, direction, vehicle, block_code, start_time, start_stop) AS id
    FROM scheduled_trips
), named(edge_type, src_label, src_id, dst_label, dst_id, qualifier) AS (
    SELECT 'EXISTS_LINE', 'Day', service_date::VARCHAR, 'Line', line_code, '' FROM daily_lines WHERE is_active
    UNION SELECT 'HAS_TRIP', 'Line', line_code, 'Direction', line_code || '|' || direction, '' FROM route_endpoints
    UNION SELECT 'STARTS_ON_POINT', 'Direction', line_code || '|' || direction, 'BusStop', origin_stop, ''
          FROM route_endpoints
    UNION SELECT 'ENDS_ON_POINT', 'Direction', line_code || '|' || direction, 'BusStop', destination_stop, ''
          FROM route_endpoints
    UNION SELECT 'HAS_BUS_STOP', 'Direction', line_code || '|' || direction, 'BusStop', stop_id, '' FROM line_stops
    UNION SELECT 'NEXT_STOP', 'BusStop', from_stop, 'BusStop', to_stop, line_code || '|' || direction
        FROM next_stop_edges
    UNION SELECT 'HAS_SCHEDULE_AT', 'Direction', line_code || '|' || direction, 'Schedule', id, '' FROM schedules
    UNION SELECT 'HAS_VEHICLE_SCHEDULED', 'Schedule', id, 'Vehicle', vehicle, '' FROM schedules
)
SELECT * FROM named
SEMI JOIN graph_vertices s ON s.label = src_label AND s.vertex_id = src_id
SEMI JOIN graph_vertices d ON d.label = dst_label AND d.vertex_id = dst_id
