-- uses: hourly_snapshot_graph
WITH RECURSIVE slices AS (
    FROM hourly_snapshot_graph
), members AS MATERIALIZED (
    SELECT DISTINCT service_date, hour_of_day, unnest([from_stop, to_stop]) AS stop_id FROM slices
), shares AS MATERIALIZED (
    SELECT service_date, hour_of_day, from_stop, to_stop,
           weight / sum(weight) OVER (PARTITION BY service_date, hour_of_day, from_stop) AS share
    FROM slices
    UNION ALL SELECT service_date, hour_of_day, stop_id, stop_id, 0 FROM members
), scores(step, service_date, hour_of_day, stop_id, score) AS (
    SELECT 0, service_date, hour_of_day, stop_id, 0.15::DOUBLE FROM members
    UNION ALL
    SELECT step + 1, service_date, hour_of_day, to_stop, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (service_date, hour_of_day)
    WHERE from_stop = stop_id AND step < 20
    GROUP BY step, service_date, hour_of_day, to_stop
)
SELECT service_date, hour_of_day, stop_id, score FROM scores WHERE step = 20
