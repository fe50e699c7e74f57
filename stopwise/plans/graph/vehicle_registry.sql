-- uses: stop_events, scheduled_trips
SELECT vehicle, bool_or(seen) AS was_seen, bool_or(NOT seen) AS was_scheduled, min(service_date) AS first_date
FROM (
    SELECT vehicle, service_date, true AS seen FROM stop_events
    UNION ALL SELECT vehicle, service_date, false FROM scheduled_trips
)
GROUP BY vehicle
