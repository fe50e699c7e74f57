-- uses: line_stops
SELECT stop_id, stop_name, stop_type, lat, lon, service_date AS first_date, 'POINT(' || lon || ' ' || lat || ')' AS wkt
FROM line_stops
WHERE lat IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stop_id ORDER BY service_date, stop_name NULLS LAST, stop_type NULLS LAST, lat, lon
) = 1
