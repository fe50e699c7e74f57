-- uses: next_stop_edges
SELECT *
FROM (SELECT line_code, count(*) AS segments, sum(metres) / 1000 AS km FROM next_stop_edges GROUP BY line_code)
JOIN (
    SELECT line_code, count(*) AS distinct_segments, sum(metres) / 1000 AS distinct_km
    FROM (SELECT DISTINCT line_code, from_stop, to_stop, metres FROM next_stop_edges) GROUP BY line_code
) USING (line_code)
