WITH volumes AS (
    SELECT DISTINCT server_id, mount_point,
           regexp_replace(replace(mount_point, '/', '\'), '\\$', '') || '\' AS base
    FROM disk_volumes
    WHERE mount_point <> '' AND drive_type = 3 AND (is_system OR is_boot) IS NOT TRUE
), pairs AS (
    SELECT job_id, mount_point, base, restore_folder, coalesce([
        e.folder FOR e IN folder_map IF lower(base) GLOB replace(lower(e.volume_pattern), '\', '\\')
    ], []) AS mapped
    FROM copy_jobs JOIN volumes ON server_id = dest_server_id
    WHERE NOT force_folders
)
SELECT job_id, mount_point, len(mapped)::INTEGER AS match_count,
       CASE match_count WHEN 0 THEN concat(base, restore_folder) WHEN 1 THEN concat(base, mapped[1])
       END AS dest_folder,
       CASE WHEN match_count > 1 THEN 'MULTIPLE_MAPPED_FOLDERS' END AS error_code
FROM pairs
