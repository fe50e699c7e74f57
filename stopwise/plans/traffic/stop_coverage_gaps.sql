-- uses: stop_zones, stop_visits
SELECT stop_id, gap, stop_name
FROM (
    SELECT stop_id, 'no_visit' AS gap FROM stop_registry ANTI JOIN stop_visits USING (stop_id)
    UNION ALL SELECT stop_id, 'no_neighbourhood' FROM stop_zones WHERE neighbourhood_id IS NULL
    UNION ALL SELECT stop_id, 'no_section' FROM stop_zones WHERE section_id IS NULL
)
JOIN stop_registry USING (stop_id)
