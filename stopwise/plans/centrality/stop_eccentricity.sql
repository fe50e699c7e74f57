-- uses: stop_hops
SELECT stop_id, count(*) - 1 AS reached, max(hops)::BIGINT AS eccentricity FROM stop_hops GROUP BY stop_id
