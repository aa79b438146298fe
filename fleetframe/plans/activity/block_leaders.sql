WITH RECURSIVE waits AS (
    SELECT DISTINCT server_id, polled_at, session_no AS waiter, blocked_by AS blocker
    FROM request_polls WHERE blocked_by > 0 AND blocked_by <> session_no
), chains AS (
    FROM waits
    UNION
    SELECT c.server_id, c.polled_at, c.waiter, w.blocker
    FROM chains c JOIN waits w
        ON w.server_id = c.server_id AND w.polled_at = c.polled_at AND w.waiter = c.blocker
), direct AS (
    SELECT server_id, polled_at, blocker, count(*) AS direct_waiters FROM waits GROUP BY ALL
), overall AS (
    SELECT server_id, polled_at, blocker, count(*) AS all_waiters
    FROM chains WHERE waiter <> blocker GROUP BY ALL
)
SELECT server_id, polled_at, blocker AS session_no, direct_waiters, all_waiters,
       NOT EXISTS (
           FROM waits w
           WHERE w.server_id = d.server_id AND w.polled_at = d.polled_at AND w.waiter = d.blocker
       ) AS is_head,
       (row_number() OVER (PARTITION BY server_id, polled_at ORDER BY all_waiters DESC, blocker))
           ::INTEGER AS leader_rank
FROM direct d JOIN overall USING (server_id, polled_at, blocker)
