SELECT DISTINCT stop_id, stop_name, string_split(stop_name, '-')[1] AS address,
       coalesce(string_split(stop_name, '-')[2], stop_name) AS neighbourhood
FROM line_points
WHERE stop_id <> '' AND stop_name IS NOT NULL
