-- uses: stop_pagerank
SELECT stop_id, hub_rank, stop_name, score,
       coalesce(list(DISTINCT line_code ORDER BY line_code) FILTER (line_code IS NOT NULL), []) AS line_codes,
       count(DISTINCT line_code) AS line_count
FROM (SELECT *, (row_number() OVER (ORDER BY round(score, 9) DESC, stop_id))::INTEGER AS hub_rank FROM stop_pagerank)
JOIN stop_registry USING (stop_id)
LEFT JOIN next_stop_edges ON to_stop = stop_id
WHERE hub_rank <= 15
GROUP BY ALL
