WITH sized AS (
    SELECT job_id, dest_server_id, requested_at, (
        SELECT coalesce(sum(size_pages), 0) * 8192 FROM db_files
        WHERE server_id = source_server_id AND db_name = source_db
    )::BIGINT AS needed_bytes, (
        SELECT coalesce(sum(free_bytes), 0) FROM (SELECT DISTINCT * FROM disk_volumes)
        WHERE server_id = dest_server_id AND mount_point IS NOT NULL AND drive_type = 3
          AND (is_system OR is_boot) IS NOT TRUE
    )::BIGINT AS free_bytes
    FROM copy_jobs
)
SELECT job_id, dest_server_id, needed_bytes, (sum(needed_bytes) OVER queue)::BIGINT AS queued_bytes,
       free_bytes, sum(needed_bytes) OVER queue <= free_bytes AS fits
FROM sized
WINDOW queue AS (PARTITION BY dest_server_id ORDER BY requested_at, job_id)
