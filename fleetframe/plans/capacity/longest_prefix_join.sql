SELECT f.server_id, db_name, file_no,
       first(mount_point ORDER BY length(mount_point) DESC, mount_point) AS mount_point
FROM db_files f LEFT JOIN disk_volumes v
    ON v.server_id = f.server_id AND starts_with(lower(physical_name), lower(mount_point))
GROUP BY f.server_id, db_name, file_no
