-- uses: hourly_snapshot_graph
WITH RECURSIVE peaks(peak, hour_of_day) AS (
    VALUES ('morning', 7), ('morning', 8), ('morning', 9), ('midday', 12), ('midday', 13), ('midday', 14)
), slices AS MATERIALIZED (
    SELECT service_date, peak, from_stop, to_stop, sum(weight) AS weight
    FROM hourly_snapshot_graph JOIN peaks USING (hour_of_day) GROUP BY ALL
), members AS MATERIALIZED (
    SELECT DISTINCT service_date, peak, unnest([from_stop, to_stop]) AS stop_id FROM slices
), shares AS MATERIALIZED (
    SELECT service_date, peak, from_stop, to_stop,
           weight / sum(weight) OVER (PARTITION BY service_date, peak, from_stop) AS share
    FROM slices
    UNION ALL SELECT service_date, peak, stop_id, stop_id, 0 FROM members
), scores(step, service_date, peak, stop_id, score) AS (
    SELECT 0, service_date, peak, stop_id, 0.15::DOUBLE FROM members
    UNION ALL
    SELECT step + 1, service_date, peak, to_stop, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (service_date, peak)
    WHERE from_stop = stop_id AND step < 20
    GROUP BY step, service_date, peak, to_stop
), hubs AS (
    SELECT *, (row_number() OVER (PARTITION BY service_date, peak ORDER BY round(score, 9) DESC, stop_id))::INTEGER
               AS hub_rank
    FROM scores WHERE step = 20 QUALIFY hub_rank <= 10
), seen AS (
    SELECT service_date, peak, stop_id, count(DISTINCT vehicle) AS buses,
           count(DISTINCT (line_code, vehicle, ts, lat, lon)) AS halts
    FROM stop_visits JOIN peaks USING (hour_of_day) GROUP BY ALL
)
SELECT service_date, peak, stop_id, hub_rank, stop_name, score,
       (SELECT count(DISTINCT line_code) FROM next_stop_edges WHERE from_stop = hubs.stop_id) AS line_count,
       coalesce(buses, 0) AS vehicles, coalesce(halts, 0) AS event_count
FROM hubs JOIN stop_registry USING (stop_id) LEFT JOIN seen USING (service_date, peak, stop_id)
