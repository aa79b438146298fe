WITH volumes AS (
    SELECT DISTINCT * FROM disk_volumes WHERE mount_point IS NOT NULL
), located AS (
    SELECT server_id, mount_point, if(size_pages > used_pages, size_pages - used_pages, 0) AS pages
    FROM db_files JOIN volumes USING (server_id)
    WHERE starts_with(lower(physical_name), lower(mount_point))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY server_id, db_name, file_no ORDER BY length(mount_point) DESC, mount_point
    )
)
SELECT server_id, mount_point, count(pages) AS files,
       (coalesce(sum(pages), 0) * 8192)::BIGINT AS reclaimable_bytes,
       CASE WHEN capacity_bytes > 0 THEN free_bytes / capacity_bytes END AS free_share,
       CASE WHEN capacity_bytes > 0 THEN (free_bytes + reclaimable_bytes) / capacity_bytes END
           AS free_share_after
FROM volumes LEFT JOIN located USING (server_id, mount_point)
GROUP BY server_id, mount_point, free_bytes, capacity_bytes
