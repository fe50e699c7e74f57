-- uses: stop_zones, located_places, terminal_links, walk_edges, stops_at_edges
WITH zoned AS (
    SELECT 'BusStop' AS label, stop_id AS id, neighbourhood_id, section_id FROM stop_zones
    UNION ALL SELECT 'Place', place_id::VARCHAR, neighbourhood_id, section_id FROM located_places
), named(edge_type, src_label, src_id, dst_label, dst_id) AS (
    SELECT 'IS_IN_NEIGHBOURHOOD', label, id, 'Neighbourhood', neighbourhood_id::VARCHAR FROM zoned
    UNION SELECT 'IS_IN_SECTION', label, id, 'Section', section_id::VARCHAR FROM zoned
    UNION SELECT 'IS_IN_TERMINAL', 'BusStop', stop_id, 'Place', place_id::VARCHAR FROM terminal_links
    UNION SELECT 'WALK', 'BusStop', stop_id, 'Place', place_id::VARCHAR FROM walk_edges
    UNION SELECT 'STOPS_AT', 'StopEvent', concat_ws('|', line_code, vehicle, ts), 'BusStop', stop_id FROM stops_at_edges
)
SELECT * FROM named WHERE dst_id IS NOT NULL
