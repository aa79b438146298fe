WITH pairs AS (
    SELECT job_id, file_no, row_number() OVER (PARTITION BY job_id ORDER BY file_no) - 1 AS turn,
           [e.folder FOR e IN folder_map IF e.folder <> ''].list_distinct().list_sort() AS folders
    FROM copy_jobs JOIN db_files ON server_id = source_server_id AND db_name = source_db
    WHERE force_folders
)
SELECT job_id, file_no, folders[turn % nullif(len(folders), 0) + 1] AS dest_folder,
       CASE WHEN dest_folder IS NULL THEN 'NO_VOLUME_FOUND_FOR_FILE' END AS error_code
FROM pairs
