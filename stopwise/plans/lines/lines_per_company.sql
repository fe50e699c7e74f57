WITH operated AS (
    SELECT DISTINCT strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date, line_code, category_code, named.company
    FROM itinerary_sections
    JOIN (SELECT DISTINCT company_code, company FROM itinerary_sections) named USING (company_code)
    WHERE line_code <> '' AND company_code <> '' AND named.company <> ''
)
SELECT 'company' AS scope, service_date, company, '' AS category, count(DISTINCT line_code) AS line_count
FROM operated GROUP BY ALL
UNION ALL
SELECT 'category', service_date, company, category, count(DISTINCT line_code)
FROM operated
JOIN (SELECT DISTINCT category_code, category FROM itinerary_sections) USING (category_code)
JOIN (SELECT strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date, line_code FROM bus_lines)
    USING (service_date, line_code)
WHERE category_code <> '' AND category <> ''
GROUP BY ALL
