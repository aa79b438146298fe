SELECT server_id, polled_at,
       'req.' || coalesce(nullif(db_name, ''), '0')
           || '.cpu[' || coalesce(nullif(login_name, ''), '0')
           || ',' || coalesce(blocked_by, 0) || ']' AS metric_key,
       coalesce(cpu_time, 0)::VARCHAR AS metric_value
FROM request_polls
