SELECT job_id, file_no,
       regexp_replace(replace(concat('E:/', restore_folder), '/', '\'), '\\$', '') || '\'
           || dest_db || '.' || replace(logical_name, '\', '_')
           || CASE type_desc
                  WHEN 'LOG' THEN '.ldf' WHEN 'ROWS' THEN if(file_no = 1, '.mdf', '.ndf')
                  WHEN 'FILESTREAM' THEN '' WHEN 'FULLTEXT' THEN '' ELSE '.unkext'
              END AS dest_path,
       'MOVE ''' || logical_name || ''' TO ''' || dest_path || '''' AS move_clause
FROM copy_jobs JOIN db_files ON server_id = source_server_id AND db_name = source_db
