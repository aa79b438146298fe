WITH polls AS (
    SELECT server_id, polled_at, count(*) AS requests,
           sum(total_elapsed_time) FILTER (session_no > 50)
               // nullif(count(total_elapsed_time) FILTER (session_no > 50), 0) AS elapsed,
           sum(cpu_time) FILTER (session_no > 50)
               // nullif(count(cpu_time) FILTER (session_no > 50), 0) AS cpu
    FROM (SELECT DISTINCT * FROM request_polls)
    GROUP BY server_id, polled_at
)
SELECT server_id, polled_at, metric_key, coalesce(figure, 0)::VARCHAR AS metric_value
FROM polls, LATERAL (VALUES
    ('req[count]', requests), ('req.stats[avg_elapsed]', elapsed), ('req.stats[avg_cpu]', cpu)
) AS metrics(metric_key, figure)
