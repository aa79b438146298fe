WITH existing AS (
    SELECT server_id AS dest_server_id, db_name AS dest_db,
           list(lower(logical_name) ORDER BY logical_name, file_no) AS names,
           list(regexp_extract(replace(physical_name, '/', '\'), '(?s)^.*\\')
                ORDER BY logical_name, file_no) AS folders,
           count(*) AS n
    FROM db_files GROUP BY server_id, db_name
)
SELECT job_id, file_no, list_contains(names, lower(logical_name)) AS name_matched,
       folders[coalesce(list_position(names, lower(logical_name)), (file_no % n + n) % n + 1)]
           AS dest_folder
FROM copy_jobs
JOIN existing USING (dest_server_id, dest_db)
JOIN db_files ON server_id = source_server_id AND db_name = source_db
WHERE use_current_folders
