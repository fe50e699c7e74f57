-- uses: route_segments, stop_registry
SELECT line_code, direction, from_stop, to_stop, service_date AS first_date, max(service_date) OVER edge AS last_date,
       line_name, category, color, card_only,
       12742000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS metres
FROM route_segments
JOIN stop_registry a ON a.stop_id = from_stop
JOIN stop_registry b ON b.stop_id = to_stop
WHERE is_active
WINDOW edge AS (PARTITION BY line_code, direction, from_stop, to_stop)
QUALIFY row_number() OVER (
    edge ORDER BY service_date, line_name NULLS LAST, category NULLS LAST, color NULLS LAST, card_only NULLS LAST
) = 1
