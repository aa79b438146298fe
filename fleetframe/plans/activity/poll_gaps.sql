WITH steps AS (
    SELECT server_id, lag(polled_at) OVER (PARTITION BY server_id ORDER BY polled_at) AS gap_start,
           polled_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM (SELECT DISTINCT server_id, polled_at FROM db_polls)
), usual AS (
    SELECT server_id, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_seconds
    FROM steps WHERE gap_start IS NOT NULL GROUP BY server_id
)
SELECT * FROM steps JOIN usual USING (server_id) WHERE gap_seconds > 2 * usual_seconds
