SELECT DISTINCT run_id, seq,
       CASE tabs WHEN 1 THEN 'DETAILED' WHEN 2 THEN 'VERBOSE' ELSE 'PROGRESS' END AS level_name,
       coalesce(tabs <= 2, false) AS is_valid
FROM (SELECT *, length(regexp_extract(message, '^\t*')) AS tabs FROM run_logs)
WHERE coalesce(log_level, '') = ''
