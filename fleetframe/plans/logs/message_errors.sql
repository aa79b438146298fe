SELECT run_id, count(*) AS message_count, count(*) FILTER (severity >= 11) AS error_count,
       string_agg(concat(message, E'\r\n'), '' ORDER BY seq) FILTER (severity >= 11)
           AS exception_text
FROM (SELECT DISTINCT * FROM run_logs)
WHERE severity IS NOT NULL
GROUP BY run_id
