SELECT server_id, 'req[requests]' AS metric_key, count(*)::VARCHAR AS metric_value
FROM request_polls GROUP BY server_id
UNION ALL
SELECT server_id, 'req[(No Column Name 2)]', coalesce(max(cpu_time), 0)::VARCHAR
FROM request_polls GROUP BY server_id
