-- uses: trusted_pings
SELECT listed.*,
       EXISTS (FROM trusted_pings p WHERE p.service_date = listed.service_date AND p.line_code = listed.line_code)
           AS is_active
FROM (
    SELECT DISTINCT strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date,
           line_code, line_name, category, color, card_only
    FROM bus_lines
    WHERE line_code <> ''
) listed
