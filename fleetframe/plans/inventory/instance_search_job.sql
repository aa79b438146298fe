WITH instances(server_id, display_name, connection_name, environment, tier, backup_policy) AS (
    SELECT server_id, display_name, server_name,
           list_max([p.prop_value FOR p IN props IF lower(p.prop_name) = 'environment']),
           list_max([p.prop_value FOR p IN props IF lower(p.prop_name) = 'tier']),
           list_max([p.prop_value FOR p IN props IF lower(p.prop_name) = 'backup_policy'])
    FROM servers
    UNION ALL
    SELECT -1, 'central', 'central', NULL, NULL, NULL
)
SELECT 'prod_tier1' AS search_name, * FROM instances
WHERE lower(environment) = 'prod' AND tier = '1'
UNION ALL
SELECT 'unprotected', * FROM instances
WHERE (backup_policy IS NULL OR backup_policy = 'none') AND (tier IS NULL OR tier <> '3')
