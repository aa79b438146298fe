WITH RECURSIVE candidates AS (
    SELECT DISTINCT job_id, mount_point, free_bytes,
           [lower(mount_point) GLOB replace(lower(p), '\', '\\')
            FOR p IN list_concat(volumes_allowed, volumes_for_data)].list_bool_or() AS for_data,
           [lower(mount_point) GLOB replace(lower(p), '\', '\\')
            FOR p IN list_concat(volumes_allowed, volumes_for_log)].list_bool_or() AS for_log
    FROM copy_jobs JOIN disk_volumes ON server_id = dest_server_id
    WHERE mount_point IS NOT NULL AND free_bytes IS NOT NULL AND drive_type = 3
      AND (is_system OR is_boot) IS NOT TRUE
), files AS (
    SELECT job_id, file_no, type_desc, size_pages * 8192 AS size, row_number() OVER (
        PARTITION BY job_id ORDER BY size_pages DESC, logical_name, file_no
    ) AS step
    FROM copy_jobs JOIN db_files ON server_id = source_server_id AND db_name = source_db
), states(job_id, step, mount_point, for_data, for_log, is_chosen, bytes_left) AS (
    SELECT job_id, 0::BIGINT, mount_point, for_data, for_log, false, free_bytes FROM candidates
    UNION ALL
    SELECT job_id, step, mount_point, for_data, for_log, wins, bytes_left - if(wins, size, 0)
    FROM (
        SELECT *, fits AND 1 = row_number() OVER (
            PARTITION BY job_id ORDER BY fits DESC, bytes_left DESC, mount_point
        ) AS wins
        FROM (
            SELECT f.job_id, f.step, mount_point, for_data, for_log, bytes_left, size,
                   bytes_left >= size AND (
                       for_data IS NULL AND for_log IS NULL
                       OR type_desc = 'ROWS' AND for_data OR type_desc = 'LOG' AND for_log
                   ) IS TRUE AS fits
            FROM states s JOIN files f ON f.job_id = s.job_id AND f.step = s.step + 1
        )
    )
)
SELECT job_id, file_no, mount_point, bytes_left,
       CASE WHEN mount_point IS NULL THEN 'NO_VOLUME_FOUND_FOR_FILE' END AS error_code
FROM files LEFT JOIN (FROM states WHERE is_chosen) USING (job_id, step)
