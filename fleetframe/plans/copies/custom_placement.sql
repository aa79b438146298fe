WITH RECURSIVE files AS (
    SELECT job_id, file_no, size_pages * 8192 AS size,
           row_number() OVER (PARTITION BY job_id ORDER BY file_no) AS step
    FROM copy_jobs JOIN db_files ON server_id = source_server_id AND db_name = source_db
), states(job_id, step, mount_point, is_chosen, bytes_left) AS (
    SELECT DISTINCT job_id, 0::BIGINT, mount_point, false, free_bytes
    FROM copy_jobs JOIN disk_volumes ON server_id = dest_server_id
    WHERE mount_point IS NOT NULL AND free_bytes IS NOT NULL AND drive_type = 3
      AND (is_system OR is_boot) IS NOT TRUE
    UNION ALL
    SELECT job_id, step, mount_point, wins, bytes_left - if(wins, size, 0)
    FROM (
        SELECT f.job_id, f.step, mount_point, bytes_left, size,
               bytes_left >= size AND 1 = row_number() OVER (
                   PARTITION BY f.job_id ORDER BY bytes_left < size, bytes_left, mount_point
               ) AS wins
        FROM states s JOIN files f ON f.job_id = s.job_id AND f.step = s.step + 1
    )
)
SELECT job_id, file_no, mount_point, bytes_left,
       CASE WHEN mount_point IS NULL THEN 'NO_VOLUME_FOUND_FOR_FILE' END AS error_code
FROM files LEFT JOIN (FROM states WHERE is_chosen) USING (job_id, step)
