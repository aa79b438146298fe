WITH sizes(table_name, row_count, database_count) AS (
    SELECT 'db_principals', count(*), count(DISTINCT (server_id, db_name)) FROM db_principals
    UNION ALL
    SELECT 'db_securables', count(*), count(DISTINCT (server_id, db_name)) FROM db_securables
    UNION ALL
    SELECT 'db_permissions', count(*), count(DISTINCT (server_id, db_name)) FROM db_permissions
)
SELECT 'hub_main.access_all.2025-03-10-063000.FORCOPY.bak' AS snapshot_name, * FROM sizes
UNION ALL
SELECT 'hub_main.access_all.FORCOPY.bak', * FROM sizes WHERE table_name = 'db_permissions'
