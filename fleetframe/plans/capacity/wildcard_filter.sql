SELECT server_id, db_name, file_no, physical_name
FROM db_files
WHERE regexp_full_match(physical_name, '(?is)e:\\mnt\\v.\\.*|[c-d]:.*\.ldf|.*_1.\.ndf')
