-- uses: vehicles_per_line
SELECT line_code, a.vehicles AS vehicles_before, b.vehicles AS vehicles_after, a.vehicles - b.vehicles AS vehicles_lost
FROM (FROM vehicles_per_line WHERE service_date = DATE '2019-05-02' AND vehicles >= 5) a
LEFT JOIN (FROM vehicles_per_line WHERE service_date = DATE '2020-05-07') b USING (line_code)
