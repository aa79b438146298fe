SELECT DISTINCT run_id, seq, logged_at, CASE
           WHEN upper(log_level) IN ('DETAILED', 'DEBUG', 'VERBOSE') THEN upper(log_level)
           WHEN log_level <> '' THEN 'PROGRESS'
           WHEN lower(split_part(message, chr(10), 1)) LIKE '_%command:%' THEN 'DEBUG'
           WHEN starts_with(message, chr(9)) THEN 'DETAILED'
           ELSE 'PROGRESS'
       END AS level_name, message
FROM run_logs
WHERE level_name IN ('PROGRESS', 'DETAILED')
