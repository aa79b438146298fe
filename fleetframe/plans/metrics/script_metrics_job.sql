WITH volumes AS (
    SELECT DISTINCT * FROM disk_volumes SEMI JOIN servers USING (server_id)
    WHERE mount_point <> '' AND drive_type = 3
)
SELECT server_id, 'vol[' || mount_point || ',free_bytes]' AS metric_key,
       coalesce(free_bytes, 0)::VARCHAR AS metric_value
FROM volumes
UNION ALL
SELECT server_id, 'vol[' || mount_point || ',is_low]', if(free_bytes < 10737418240, 'True', '0')
FROM volumes
UNION ALL
SELECT server_id, 'vol.count[__results]', count(mount_point)::VARCHAR
FROM servers LEFT JOIN volumes USING (server_id) GROUP BY server_id
UNION ALL
SELECT server_id, 'vol.largest', max(capacity_bytes)::VARCHAR
FROM volumes WHERE capacity_bytes IS NOT NULL GROUP BY server_id
