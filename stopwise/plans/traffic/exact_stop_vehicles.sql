-- uses: stop_visits
SELECT stop_id, period, count(DISTINCT service_date) AS visit_days, count(DISTINCT vehicle) AS vehicles
FROM (SELECT *, unnest([strftime(service_date, '%Y-%m'), strftime(service_date, '%Y')]) AS period FROM stop_visits)
GROUP BY ALL
