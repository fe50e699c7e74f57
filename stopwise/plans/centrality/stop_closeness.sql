-- uses: stop_hops
SELECT stop_id, count(*) - 1 AS reached, sum(hops)::BIGINT AS total_hops,
       coalesce(reached / nullif(total_hops, 0), 0) AS closeness,
       coalesce(sum(1 / nullif(hops, 0)) / (SELECT count(*) - 1 FROM stop_registry), 0) AS harmonic
FROM stop_hops GROUP BY stop_id
