SELECT DISTINCT run_id, seq, CASE
           WHEN upper(log_level) IN ('DETAILED', 'DEBUG', 'VERBOSE') THEN upper(log_level)
           WHEN log_level <> '' THEN 'PROGRESS'
           WHEN lower(split_part(message, chr(10), 1)) LIKE '_%command:%' THEN 'DEBUG'
           WHEN starts_with(message, chr(9)) THEN 'DETAILED'
           ELSE 'PROGRESS'
       END AS level_name,
       list_position(['PROGRESS', 'DETAILED', 'DEBUG', 'VERBOSE'], level_name) AS level_no,
       concat(strftime(logged_at, '%Y-%m-%d %H:%M:%S'), ' [', level_name, '] ', message)
           AS verbose_line
FROM run_logs
