WITH readings AS (
    SELECT DISTINCT server_id, db_name, polled_at, log_used_pct
    FROM db_polls WHERE log_used_pct IS NOT NULL
), history AS (
    SELECT server_id, db_name, list(log_used_pct ORDER BY log_used_pct) AS seen,
           (count(*) + 1) // 2 AS middle
    FROM readings WHERE polled_at < TIMESTAMP '2025-03-08'
    GROUP BY server_id, db_name HAVING count(*) >= 8
), baselines AS (
    SELECT server_id, db_name, seen[middle] AS usual_pct,
           greatest(list_sort([abs(pct - seen[middle]) FOR pct IN seen])[middle], 1)::DECIMAL(6, 2)
               AS spread_pct
    FROM history
)
SELECT * FROM readings JOIN baselines USING (server_id, db_name)
WHERE polled_at >= TIMESTAMP '2025-03-08' AND log_used_pct - usual_pct > 5 * spread_pct
