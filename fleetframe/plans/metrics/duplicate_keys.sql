SELECT server_id,
       'file[' || coalesce(nullif(logical_name, ''), '0') || ',' || name || ']' AS metric_key,
       count(*) AS copies, count(DISTINCT coalesce(pages, 0)) AS distinct_values
FROM db_files,
     LATERAL (VALUES ('size_pages', size_pages), ('used_pages', used_pages)) AS data(name, pages)
GROUP BY ALL
HAVING count(*) > 1
