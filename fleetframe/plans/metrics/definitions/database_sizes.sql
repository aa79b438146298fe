SELECT db_name, sum(size_pages) AS size_pages, sum(used_pages) AS used_pages
FROM db_files
GROUP BY db_name
