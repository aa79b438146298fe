SELECT server_id, db_name, file_no, logical_name,
       row_number() OVER (
           PARTITION BY server_id
           ORDER BY type_desc <> 'LOG', size_pages - used_pages NULLS FIRST, db_name, file_no
       ) AS shrink_rank,
       (size_pages - used_pages) / 128 AS free_mb,
       CASE type_desc
           WHEN 'LOG' THEN 'DBCC SHRINKFILE([' || logical_name || '],1)'
           WHEN 'ROWS' THEN 'DBCC SHRINKFILE([' || logical_name || '],1,NOTRUNCATE);'
                         || 'DBCC SHRINKFILE([' || logical_name || '],1,TRUNCATEONLY);'
       END AS shrink_command
FROM db_files
QUALIFY size_pages > 16384 AND shrink_rank > 0
