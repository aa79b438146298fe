SELECT server_id, server_name AS connection_name,
    list_max([p.prop_value FOR p IN props IF lower(p.prop_name) = 'environment']) AS environment,
    list_max([p.prop_value FOR p IN props IF lower(p.prop_name) = 'tier']) AS tier,
    list_max([p.prop_value FOR p IN props IF lower(p.prop_name) = 'site']) AS site,
    list_max([p.prop_value FOR p IN props IF lower(p.prop_name) = 'owner_team']) AS owner_team,
    list_max([p.prop_value FOR p IN props IF lower(p.prop_name) = 'backup_policy'])
        AS backup_policy,
    list_max([p.prop_value FOR p IN props IF lower(p.prop_name) = 'support_end']) AS support_end
FROM servers
UNION ALL BY NAME
SELECT -1 AS server_id, 'central' AS connection_name
