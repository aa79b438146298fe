WITH RECURSIVE requests AS (
    SELECT lower(file_path) AS path_key, look_id, seen_at, modified_at,
           row_number() OVER (PARTITION BY lower(file_path) ORDER BY seen_at, look_id) AS step
    FROM share_files WHERE starts_with(file_path, '\\')
), states(path_key, step, downloads, last_download, last_check, look_id) AS (
    SELECT DISTINCT path_key, 0::BIGINT, 0::BIGINT, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::BIGINT
    FROM requests
    UNION ALL
    SELECT path_key, step, downloads + if(fetches, 1, 0), if(fetches, seen_at, last_download),
           if(is_due, seen_at, last_check), if(fetches, requested, look_id)
    FROM (
        SELECT s.* REPLACE (r.step AS step), seen_at, r.look_id AS requested,
               downloads > 0 AND coalesce(seen_at >= last_check + INTERVAL 600 SECOND, true)
                   AS is_due,
               downloads = 0 AND modified_at IS NOT NULL OR is_due AND modified_at >= last_download
                   AS fetches
        FROM states s JOIN requests r ON r.path_key = s.path_key AND r.step = s.step + 1
    )
)
SELECT path_key, downloads, last_download, last_check, size_bytes, file_text
FROM (FROM states QUALIFY step = max(step) OVER (PARTITION BY path_key))
JOIN share_files USING (look_id)
