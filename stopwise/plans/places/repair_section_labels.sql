WITH tidied AS (
    SELECT place_id, section_name AS stored_name,
           'REGIONAL ' || regexp_replace(upper(trim(section_name, ' ')), '^REGIONAL ', '') AS tidy
    FROM places
), matches AS (
    SELECT place_id, zone_name
    FROM tidied JOIN (SELECT DISTINCT zone_name FROM zones WHERE kind = 'section') ON length(tidy) = length(zone_name)
    WHERE list_bool_and([tidy[i] IN (zone_name[i], chr(65533)) FOR i IN generate_series(1, length(tidy))])
)
SELECT place_id, stored_name, count(zone_name)::INTEGER AS candidates,
       CASE WHEN count(zone_name) = 1 THEN min(zone_name) ELSE stored_name END AS repaired_name
FROM tidied LEFT JOIN matches USING (place_id)
GROUP BY place_id, stored_name
