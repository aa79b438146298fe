WITH databases AS (
    SELECT server_id, db_name, sum(size_pages) AS size, coalesce(sum(used_pages), 0) AS used
    FROM db_files GROUP BY ALL
), metrics(server_id, metric_key, metric_value) AS (
    SELECT server_id, 'files[count]', count(file_no)::VARCHAR
    FROM servers LEFT JOIN db_files USING (server_id) GROUP BY server_id
    UNION ALL
    SELECT server_id, 'db[' || db_name || ',size_pages]', size::VARCHAR FROM databases
    UNION ALL
    SELECT server_id, 'db[' || db_name || ',used_pages]', used::VARCHAR FROM databases
    UNION ALL
    SELECT server_id, 'db.discovery', '{"data":[' || string_agg(
        '{"{#DB_NAME}":' || to_json(db_name)::VARCHAR || '}', ',' ORDER BY db_name
    ) || ']}'
    FROM databases GROUP BY server_id
)
SELECT server_id, replace(server_name, '\', ' ') AS host, metric_key, metric_value
FROM metrics JOIN servers USING (server_id)
WHERE server_name <> ''
