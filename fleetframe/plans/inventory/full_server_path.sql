WITH RECURSIVE walk(server_id, hierarchy_level, next_group_id, server_path, used) AS (
    SELECT server_id, 1, server_group_id, display_name, []::BIGINT[]
    FROM servers SEMI JOIN server_groups USING (server_group_id)
    UNION ALL
    SELECT server_id, hierarchy_level + 1, parent_id, group_name || '/' || server_path,
           list_append(used, server_group_id)
    FROM walk JOIN server_groups ON server_group_id = next_group_id
    WHERE parent_id IS NOT NULL AND NOT list_contains(used, server_group_id)
)
SELECT server_id, server_path, hierarchy_level,
       CASE WHEN server_group_id IS NULL THEN 'lost' WHEN parent_id IS NULL THEN 'root'
            ELSE 'ring' END AS ends_at
FROM walk LEFT JOIN server_groups ON server_group_id = next_group_id
QUALIFY hierarchy_level = max(hierarchy_level) OVER (PARTITION BY server_id)
