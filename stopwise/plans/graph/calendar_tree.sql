WITH hours AS (
    SELECT unnest(range(make_timestamp(min(file_name[:4])::INTEGER, 1, 1, 0, 0, 0),
                        make_timestamp(max(file_name[:4])::INTEGER + 1, 1, 1, 0, 0, 0), INTERVAL 1 HOUR)) AS t
    FROM bus_lines
), nodes(node_id, label, node_value, parent_id) AS (
    SELECT strftime(t, '%Y'), 'Year', year(t), NULL FROM hours
    UNION SELECT strftime(t, '%Y-%m'), 'Month', month(t), strftime(t, '%Y') FROM hours
    UNION SELECT strftime(t, '%Y-%m-%d'), 'Day', day(t), strftime(t, '%Y-%m') FROM hours
    UNION SELECT strftime(t, '%Y-%m-%d %H'), 'Hour', hour(t), strftime(t, '%Y-%m-%d') FROM hours
)
SELECT node_id, label, node_value::INTEGER AS node_value, parent_id,
       lead(node_id) OVER (PARTITION BY label ORDER BY node_id) AS next_id
FROM nodes
