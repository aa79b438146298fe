WITH requests AS (
    SELECT job_id, recent_since, nullif(recent_mask, '') AS mask,
           regexp_replace(lower(replace(nullif(backup_folder, ''), '/', '\')), '\\$', '') || '\'
               AS folder,
           lower(replace(server_name || '.' || source_db, '\', '_')) AS prefix
    FROM copy_jobs LEFT JOIN servers ON server_id = source_server_id
    WHERE use_recent
), files AS (
    SELECT file_path, modified_at, regexp_extract(lower(file_path), '(?s)^.*\\') AS folder,
           string_split(lower(file_path), '\')[-1] AS name
    FROM share_files WHERE modified_at IS NOT NULL
), found AS (
    SELECT job_id, file_path, modified_at
    FROM requests JOIN files USING (folder)
    WHERE coalesce(modified_at >= recent_since, true)
      AND CASE WHEN mask IS NOT NULL THEN name GLOB replace(lower(mask), '\', '\\')
               ELSE starts_with(name, prefix)
                    AND ends_with(name[length(prefix) + 1:], 'forcopy.bak') END
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY modified_at DESC, file_path) = 1
)
SELECT job_id, file_path, modified_at FROM requests LEFT JOIN found USING (job_id)
