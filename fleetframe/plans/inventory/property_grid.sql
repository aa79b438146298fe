WITH instances AS (
    SELECT server_id, server_name AS connection_name, display_name, description FROM servers
    UNION ALL
    SELECT -1, 'central', 'central', 'CMS'
), cells AS (
    SELECT *, unnest(['environment', 'tier', 'site', 'owner_team', 'backup_policy', 'support_end'])
              AS prop_name
    FROM instances
), entries AS (
    SELECT server_id, lower(prop.prop_name) AS prop_name, prop.prop_value
    FROM (SELECT server_id, unnest(props) AS prop FROM servers)
)
SELECT * FROM cells LEFT JOIN entries USING (server_id, prop_name)
