SELECT 0 AS result_index, server_id, count(*) AS n, max(size_pages)::VARCHAR AS detail,
       NULL::BIGINT AS free_bytes, false AS is_error
FROM db_files GROUP BY server_id
UNION ALL
SELECT unnest([1, 2]), NULL, NULL, NULL, NULL, true
UNION ALL
SELECT 3, server_id, count(*), max(mount_point), max(free_bytes), false
FROM disk_volumes GROUP BY server_id
