SELECT *, round_trips / trips AS share, (sum(trips) OVER ())::BIGINT AS all_trips,
       (sum(round_trips) OVER ())::BIGINT AS all_round_trips, all_round_trips / all_trips AS all_share
FROM (
    SELECT user_type, count(*) AS trips, count(*) FILTER (from_station_id = to_station_id) AS round_trips
    FROM bike_trips WHERE user_type IS DISTINCT FROM 'Dependent' GROUP BY user_type
)
QUALIFY row_number() OVER () > 0 AND user_type IS NOT NULL
