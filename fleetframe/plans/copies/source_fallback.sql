WITH files AS (
    SELECT lower(file_path) AS path, modified_at, regexp_extract(path, '(?s)^.*\\') AS folder,
           string_split(path, '\')[-1] AS name
    FROM share_files WHERE modified_at IS NOT NULL
), requests AS (
    SELECT copy_jobs.*, lower(replace(server_name || '.' || source_db, '\', '_')) AS prefix,
           regexp_replace(lower(replace(nullif(backup_folder, ''), '/', '\')), '\\$', '') || '\'
               AS folder,
           [upper(letter) FOR letter IN source_order IF letter IS NOT NULL] AS given,
           if(len(given) > 0, given, ['E', 'R', 'S']) AS letters
    FROM copy_jobs LEFT JOIN servers ON server_id = source_server_id
), with_recent AS (
    SELECT job_id FROM requests JOIN files USING (folder)
    WHERE coalesce(modified_at >= recent_since, true)
      AND CASE WHEN recent_mask <> '' THEN name GLOB replace(lower(recent_mask), '\', '\\')
               ELSE starts_with(name, prefix)
                    AND ends_with(name[length(prefix) + 1:], 'forcopy.bak') END
), attempts AS (
    SELECT job_id, step, CASE
        WHEN letter = 'E' AND explicit_path <> '' THEN
            CASE WHEN lower(explicit_path) IN (SELECT path FROM files) THEN 'E'
                 WHEN must_use THEN 'NO_EXISTENT_BACKUP_NAME_FOUND' END
        WHEN letter = 'R' AND use_recent THEN
            CASE WHEN job_id IN (SELECT job_id FROM with_recent) THEN 'R'
                 WHEN must_use THEN 'NO_RECENT_BACKUP_FOUND' END
        WHEN letter = 'S' AND EXISTS (
            FROM db_files WHERE server_id = source_server_id AND db_name = source_db
        ) THEN 'S'
    END AS result
    FROM (
        SELECT *, unnest(letters) AS letter, generate_subscripts(letters, 1) AS step FROM requests
    )
), decided AS (
    SELECT job_id, coalesce(arg_min(result, step), 'NO_SOURCE_BACKUP') AS result
    FROM attempts GROUP BY job_id
)
SELECT job_id, CASE WHEN length(result) = 1 THEN result END AS source_kind,
       CASE WHEN length(result) > 1 THEN result END AS error_code
FROM decided
