SELECT g.server_id, g.db_name, grantee_no,
       if(state_desc = 'GRANT_WITH_GRANT_OPTION', 'GRANT', state_desc) || ' ' || permission_name
       || CASE g.class_desc
           WHEN 'DATABASE' THEN ''
           WHEN 'DATABASE_PRINCIPAL' THEN ' ON ' || CASE target.type_desc
               WHEN 'DATABASE_ROLE' THEN 'ROLE' WHEN 'APPLICATION_ROLE' THEN 'APPLICATION ROLE'
               ELSE 'USER' END || '::[' || replace(target.principal_name, ']', ']]') || ']'
           WHEN 'OBJECT_OR_COLUMN' THEN ' ON OBJECT::[' || replace(schema_name, ']', ']]') || '].['
               || replace(securable_name, ']', ']]') || ']'
               || if(minor_no > 0 AND column_names[minor_no] <> '',
                     '(' || column_names[minor_no] || ')', '')
           ELSE ' ON ' || replace(g.class_desc, '_', ' ') || '::['
               || replace(securable_name, ']', ']]') || ']'
       END || ' TO [' || grantee.principal_name || ']'
       || if(state_desc = 'GRANT_WITH_GRANT_OPTION', ' WITH GRANT OPTION', '') AS statement_text,
       statement_text IS NULL AS is_rejected
FROM db_permissions g
LEFT JOIN db_securables USING (server_id, db_name, class_desc, major_no)
JOIN db_principals grantee ON grantee.server_id = g.server_id AND grantee.db_name = g.db_name
    AND grantee.principal_no = g.grantee_no
LEFT JOIN db_principals target ON target.server_id = g.server_id AND target.db_name = g.db_name
    AND target.principal_no = g.major_no
WHERE NOT grantee.is_fixed_role AND grantee.principal_name NOT LIKE '##%'
  AND lower(grantee.principal_name) NOT IN ('dbo', 'guest', 'sys', 'information_schema', 'public')
