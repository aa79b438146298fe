SELECT DISTINCT server_id, mount_point, volume_label, free_bytes
FROM disk_volumes
WHERE mount_point IS NOT NULL
