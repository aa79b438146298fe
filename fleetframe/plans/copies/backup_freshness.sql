WITH databases AS (
    SELECT DISTINCT server_id, db_name,
           lower(replace(server_name || '.' || db_name, '\', '_')) AS prefix
    FROM db_files LEFT JOIN servers USING (server_id)
), files AS (
    SELECT lower(file_path) AS path, string_split(path, '\')[-1] AS name, modified_at
    FROM share_files WHERE modified_at IS NOT NULL
)
SELECT server_id, db_name, count(DISTINCT path) AS backup_count, max(modified_at) AS newest_at,
       CASE WHEN newest_at IS NULL THEN 'none'
            WHEN newest_at >= TIMESTAMP '2025-03-03' THEN 'fresh' ELSE 'stale' END AS status
FROM databases LEFT JOIN files
    ON split_part(name, '.', 1) = split_part(prefix, '.', 1) AND starts_with(name, prefix)
    AND regexp_full_match(name[length(prefix) + 1:], '(\.\d{4}-\d\d-\d\d-\d{6})?\.forcopy\.bak')
GROUP BY server_id, db_name
