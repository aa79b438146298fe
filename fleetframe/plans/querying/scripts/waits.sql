-- What the users' requests wait for.
SELECT
    wait_type,
    count(*) AS requests,
    count(DISTINCT server_id) AS server_count,
    sum(total_elapsed_time) AS elapsed_ms
FROM request_polls
WHERE session_no > 50
GROUP BY wait_type
