SELECT strptime(file_name[:10], '%Y_%m_%d')::DATE AS service_date, line_code, direction,
       TRY_CAST(seq AS INTEGER) AS seq, stop_id, stop_name
FROM line_points raw
WHERE line_code <> '' AND direction <> '' AND stop_id <> '' AND regexp_full_match(raw.seq, '\d{1,9}')
