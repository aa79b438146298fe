WITH candidates AS (
    SELECT DISTINCT job_id, mount_point, free_bytes,
           [lower(mount_point) GLOB replace(lower(p), '\', '\\')
            FOR p IN list_concat(volumes_allowed, volumes_for_data)].list_bool_or() AS for_data,
           [lower(mount_point) GLOB replace(lower(p), '\', '\\')
            FOR p IN list_concat(volumes_allowed, volumes_for_log)].list_bool_or() AS for_log
    FROM copy_jobs JOIN disk_volumes ON server_id = dest_server_id
    WHERE mount_point IS NOT NULL AND drive_type = 3 AND (is_system OR is_boot) IS NOT TRUE
)
SELECT job_id, mount_point,
       CASE WHEN for_data IS NULL AND for_log IS NULL THEN 'ANY'
            ELSE if(for_data, 'D', '') || if(for_log, 'L', '') END AS files_allowed,
       free_bytes
FROM candidates
WHERE files_allowed <> ''
