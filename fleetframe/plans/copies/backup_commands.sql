WITH fresh AS (
    SELECT job_id, source_db, version_number,
           regexp_replace(replace(nullif(backup_folder, ''), '/', '\'), '\\$', '') || '\'
               || replace(nullif(server_name, '') || '.' || source_db, '\', '_') || '.FORCOPY.bak'
               AS backup_path
    FROM copy_jobs JOIN ${source_fallback} USING (job_id)
    LEFT JOIN (servers JOIN ${version_columns} USING (server_id)) ON server_id = source_server_id
    WHERE source_kind = 'S'
)
SELECT job_id, backup_path,
       'BACKUP DATABASE [' || replace(source_db, ']', ']]') || '] TO DISK = '''
           || replace(backup_path, '''', '''''') || ''' WITH STATS = 10'
           || if(version_number > 8, ', COPY_ONLY', '')
           || if(version_number >= 10, ', COMPRESSION', '') || ', INIT, FORMAT' AS statement_text,
       CASE WHEN backup_path IS NULL THEN 'NO_SOURCE_BACKUP' END AS error_code
FROM fresh
