-- uses: daily_lines, stop_registry, route_endpoints, scheduled_trips, vehicle_registry, stop_events, calendar_tree
SELECT 'Line' AS label, line_code AS vertex_id, min(service_date) AS first_date,
       first(line_name ORDER BY service_date, line_name NULLS LAST) AS caption
FROM daily_lines GROUP BY line_code
UNION ALL SELECT 'BusStop', stop_id, first_date, stop_name FROM stop_registry
UNION ALL SELECT 'Direction', line_code || '|' || direction, min(service_date), NULL FROM route_endpoints GROUP BY 2
UNION ALL SELECT DISTINCT 'Schedule',
       concat_ws('|', service_date, line_code, direction, vehicle, block_code, start_time, start_stop), service_date,
           NULL
FROM scheduled_trips
UNION ALL SELECT 'Vehicle', vehicle, first_date, NULL FROM vehicle_registry
UNION ALL SELECT DISTINCT 'StopEvent', concat_ws('|', line_code, vehicle, ts), service_date, NULL FROM stop_events
UNION ALL SELECT label, node_id, NULL, NULL FROM calendar_tree
