WITH volumes AS (
    SELECT DISTINCT job_id, server_id, dest_db AS db_name, mount_point, free_bytes
    FROM copy_jobs JOIN disk_volumes ON server_id = dest_server_id
    WHERE mount_point IS NOT NULL AND drive_type = 3 AND (is_system OR is_boot) IS NOT TRUE
), located AS (
    SELECT job_id, mount_point, size_pages
    FROM volumes JOIN db_files USING (server_id, db_name)
    WHERE starts_with(lower(physical_name), lower(mount_point))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY job_id, file_no ORDER BY length(mount_point) DESC, mount_point
    )
)
SELECT job_id, mount_point, free_bytes AS real_free_bytes,
       (coalesce(sum(size_pages), 0) * 8192)::BIGINT AS credit_bytes,
       free_bytes + credit_bytes AS usable_bytes
FROM volumes LEFT JOIN located USING (job_id, mount_point)
GROUP BY job_id, mount_point, free_bytes
