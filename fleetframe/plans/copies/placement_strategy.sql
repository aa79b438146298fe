WITH sizes AS (
    SELECT server_id, db_name, count(*) AS files, sum(size_pages) * 8192 AS bytes
    FROM db_files GROUP BY ALL
), with_volumes AS (
    SELECT job_id FROM copy_jobs JOIN disk_volumes ON server_id = dest_server_id
    WHERE mount_point IS NOT NULL AND drive_type = 3 AND (is_system OR is_boot) IS NOT TRUE
      AND [
          lower(mount_point) GLOB replace(lower(p), '\', '\\')
          FOR p IN list_concat(volumes_allowed, volumes_for_data, volumes_for_log)
      ].list_bool_or() IS NOT FALSE
)
SELECT job_id, CASE
           WHEN source.files IS NULL THEN 'NO_FILES_INFO'
           WHEN no_relocate THEN 'NORELOCFILES'
           WHEN list_count(file_map) > 0 THEN 'MANUAL_MAPPING'
           WHEN use_current_folders AND dest.files > 0 THEN 'REPLACE_EXISTENT'
           WHEN use_current_folders AND must_replace THEN 'NO_DESTINATION_FILES'
           WHEN force_folders AND [e.folder <> '' FOR e IN folder_map].list_bool_or()
               THEN 'RANDOM_LEAST_USED'
           WHEN job_id IN (SELECT job_id FROM with_volumes) THEN 'BIGGERS_FIRST'
           ELSE 'NO_VOLUMES_AVAILABLE'
       END AS outcome,
       coalesce(source.files, 0) AS files, coalesce(source.bytes, 0)::BIGINT AS total_bytes
FROM copy_jobs
LEFT JOIN sizes source ON source.server_id = source_server_id AND source.db_name = source_db
LEFT JOIN sizes dest ON dest.server_id = dest_server_id AND dest.db_name = dest_db
