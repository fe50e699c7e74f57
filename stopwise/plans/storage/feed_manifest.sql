WITH files AS (
    SELECT split_part(archive_path, '/', 1) AS depot,
           strptime(split_part(archive_path, '/', -1)[:10], '%Y_%m_%d')::DATE AS file_date
    FROM feed_archives
), owed AS (
    SELECT depot, feed, service_date,
           depot || strftime(service_date, '/%Y-%m/') || lower(feed) || strftime(service_date, '/%Y_%m_%d_')
               || feed || '.json.xz' AS expected_path
    FROM (SELECT DISTINCT depot FROM files),
         unnest(['linhas', 'pontosLinha', 'tabelaLinha', 'tabelaVeiculo', 'trechosItinerarios', 'veiculos']) f(feed),
         (SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS service_date
             FROM files)
)
SELECT owed.*, archive_path IS NOT NULL AS is_present, octet_length(payload) AS archive_bytes
FROM owed LEFT JOIN feed_archives ON archive_path = expected_path
