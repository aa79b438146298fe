WITH files AS (
    SELECT *, avg(size_pages) OVER (PARTITION BY server_id) AS average,
           row_number() OVER (PARTITION BY server_id ORDER BY size_pages DESC, db_name) AS place
    FROM db_files
), slack AS (
    SELECT server_id, db_name, sum(size_pages) // nullif(sum(used_pages), 0) AS amount,
           bool_or(amount IS NULL) OVER (PARTITION BY server_id) AS fails
    FROM db_files GROUP BY server_id, db_name
), answers(server_id, query_name, db_name, amount, status) AS (
    SELECT server_id, 'largest', db_name, size_pages, 'ok' FROM files WHERE place = 1
    UNION ALL
    SELECT server_id, 'above_average', db_name, count(*), 'ok'
    FROM files WHERE size_pages > average GROUP BY server_id, db_name
    UNION ALL
    SELECT server_id, 'polls', db_name, count(DISTINCT polled_at), 'ok'
    FROM db_files LEFT JOIN db_polls USING (server_id, db_name) GROUP BY server_id, db_name
    UNION ALL
    SELECT server_id, 'slack', db_name, amount, 'ok' FROM slack WHERE NOT fails
    UNION ALL
    SELECT DISTINCT server_id, 'slack', NULL, NULL, 'error' FROM slack WHERE fails
)
SELECT server_id, query_name, db_name, amount::BIGINT AS amount, coalesce(status, 'empty') AS status
FROM (
    SELECT server_id, unnest(['largest', 'above_average', 'polls', 'slack']) AS query_name
    FROM servers WHERE server_name <> ''
) LEFT JOIN answers USING (server_id, query_name)
