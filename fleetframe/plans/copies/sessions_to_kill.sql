WITH chosen AS (
    SELECT job_id, dest_server_id AS server_id, dest_db AS db_name, (
        SELECT max(polled_at) FROM request_polls r
        WHERE r.server_id = dest_server_id AND polled_at <= requested_at
    ) AS polled_at
    FROM copy_jobs
)
SELECT job_id, session_no, polled_at, count(DISTINCT request_no) AS requests,
       min(login_name) AS login_name, max(total_elapsed_time) AS longest_ms,
       'KILL ' || session_no AS statement_text
FROM chosen JOIN request_polls USING (server_id, db_name, polled_at)
GROUP BY job_id, session_no, polled_at
