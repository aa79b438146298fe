SELECT replace(server_name, '\', ' ') AS host,
       '- ' || array_to_string([
           CASE WHEN regexp_matches(field, '[ \t\r\n"]')
                THEN '"' || field.replace('\', '\\').replace('"', '\"')
                                 .replace(chr(13), '\r').replace(chr(10), '\n') || '"'
                ELSE field END
           FOR field IN [
               'db[' || db_name || ',log_reuse_wait]', coalesce(nullif(log_reuse_wait, ''), '0')
           ]
       ], ' ') AS metric_line
FROM (SELECT DISTINCT * FROM db_polls) JOIN servers USING (server_id)
WHERE server_name <> ''
