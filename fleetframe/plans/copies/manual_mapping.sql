WITH pairs AS (
    SELECT job_id, file_no,
           [
               if(coalesce(e.logical_name, '') = '', 'EMPTY_LOGICAL_NAME', 'EMPTY_PHYSICAL_NAME')
               FOR e IN file_map
               IF e IS NOT NULL AND (e.logical_name <> '' AND e.physical_name <> '') IS NOT TRUE
           ][1] AS defect,
           [e.physical_name FOR e IN file_map IF lower(e.logical_name) = lower(f.logical_name)][1]
               AS path
    FROM copy_jobs JOIN db_files f ON server_id = source_server_id AND db_name = source_db
    WHERE list_count(file_map) > 0
)
SELECT job_id, file_no, CASE WHEN defect IS NULL THEN path END AS dest_path,
       coalesce(defect, CASE WHEN path IS NULL THEN 'NO_VOLUME_FOUND_FOR_FILE' END) AS error_code
FROM pairs
