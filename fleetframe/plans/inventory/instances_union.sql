SELECT server_id, server_name AS connection_name, display_name, description FROM servers
UNION ALL
SELECT -1, 'central', 'central', 'CMS'
