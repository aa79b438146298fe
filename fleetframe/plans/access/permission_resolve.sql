SELECT g.server_id, g.db_name, grantee.principal_name, permission_name, state_desc,
       CASE g.class_desc
           WHEN 'OBJECT_OR_COLUMN' THEN 'OBJECT'
           WHEN 'DATABASE_PRINCIPAL' THEN CASE
               WHEN target.type_desc = 'DATABASE_ROLE' THEN 'ROLE'
               WHEN target.type_desc = 'APPLICATION_ROLE' THEN 'APPLICATION ROLE'
               WHEN target.type_desc IS NOT NULL THEN 'USER' END
           ELSE replace(g.class_desc, '_', ' ')
       END AS securable_class,
       '[' || CASE g.class_desc
           WHEN 'DATABASE' THEN replace(g.db_name, ']', ']]')
           WHEN 'DATABASE_PRINCIPAL' THEN replace(target.principal_name, ']', ']]')
           WHEN 'OBJECT_OR_COLUMN'
               THEN replace(schema_name, ']', ']]') || '].[' || replace(s.securable_name, ']', ']]')
           ELSE replace(s.securable_name, ']', ']]')
       END || ']' AS securable_name,
       CASE WHEN g.class_desc = 'OBJECT_OR_COLUMN' AND minor_no > 0 THEN column_names[minor_no] END
           AS column_name
FROM db_permissions g
LEFT JOIN db_securables s USING (server_id, db_name, class_desc, major_no)
JOIN db_principals grantee ON grantee.server_id = g.server_id AND grantee.db_name = g.db_name
    AND grantee.principal_no = g.grantee_no
LEFT JOIN db_principals target ON target.server_id = g.server_id AND target.db_name = g.db_name
    AND target.principal_no = g.major_no
WHERE NOT grantee.is_fixed_role AND grantee.principal_name NOT LIKE '##%'
  AND lower(grantee.principal_name) NOT IN ('dbo', 'guest', 'sys', 'information_schema', 'public')
