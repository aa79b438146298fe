WITH polls AS (
    SELECT server_id, polled_at, list(DISTINCT db_name) AS names FROM db_polls GROUP BY ALL
), steps AS (
    SELECT *, lag(names) OVER in_time AS earlier, lag(polled_at) OVER in_time AS previous_polled_at
    FROM polls
    WINDOW in_time AS (PARTITION BY server_id ORDER BY polled_at)
)
SELECT server_id, polled_at, unnest([n FOR n IN names IF NOT list_contains(earlier, n)]) AS db_name,
       'found' AS change_kind, previous_polled_at
FROM steps
UNION ALL
SELECT server_id, polled_at, unnest([n FOR n IN earlier IF NOT list_contains(names, n)]),
       'lost', previous_polled_at
FROM steps
