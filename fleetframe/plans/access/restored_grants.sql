WITH sides AS (
    SELECT job_id, dest_server_id, dest_db, unnest(['source', 'saved']) AS origin,
           unnest([source_server_id, dest_server_id]) AS server_id,
           unnest([source_db, dest_db]) AS db_name
    FROM copy_jobs
    WHERE keep_permissions AND EXISTS (
        FROM db_principals p WHERE p.server_id = source_server_id AND p.db_name = source_db
    )
), present AS (
    SELECT job_id, lower(principal_name) AS name, type_desc
    FROM sides JOIN db_principals USING (server_id, db_name) WHERE origin = 'source'
    UNION
    SELECT job_id, principal_name, type_desc FROM ${permission_restore_job}
    WHERE outcome = 'created'
), targets(job_id, class, name, columns) AS (
    SELECT job_id,
           CASE type_desc WHEN 'DATABASE_ROLE' THEN 'ROLE'
                          WHEN 'APPLICATION_ROLE' THEN 'APPLICATION ROLE' ELSE 'USER' END,
           replace(name, ']', ']]'), NULL
    FROM present
    UNION ALL
    SELECT job_id, 'DATABASE', replace(dest_db, ']', ']]'), NULL FROM sides
    UNION ALL
    SELECT job_id, if(class_desc = 'OBJECT_OR_COLUMN', 'OBJECT', replace(class_desc, '_', ' ')),
           if(class_desc = 'OBJECT_OR_COLUMN', replace(schema_name, ']', ']]') || '].[', '')
               || replace(securable_name, ']', ']]'),
           [lower(c) FOR c IN column_names]
    FROM sides JOIN db_securables USING (server_id, db_name)
    WHERE origin = 'source' AND class_desc NOT IN ('DATABASE', 'DATABASE_PRINCIPAL')
), offered AS (
    SELECT job_id, 'membership' AS kind, lower(member_name) AS principal_name,
           lower(role_name) AS role_name, origin
    FROM sides JOIN ${role_membership} USING (server_id, db_name)
    UNION BY NAME
    SELECT job_id, 'grant' AS kind, lower(principal_name) AS principal_name, permission_name,
           state_desc, securable_class,
           lower(if(securable_class = 'DATABASE', '[' || replace(dest_db, ']', ']]') || ']',
                    g.securable_name)) AS securable_name,
           lower(column_name) AS column_name, origin
    FROM sides JOIN ${permission_resolve} g USING (server_id, db_name)
    WHERE g.securable_name IS NOT NULL
    UNION BY NAME
    SELECT job_id, 'owner' AS kind, origin,
           min(list_min([l.login_name FOR l IN logins IF l.sid = p.sid AND l.login_name <> '']))
               FILTER (lower(principal_name) = 'dbo') AS owner_login
    FROM sides JOIN db_principals p USING (server_id, db_name)
    LEFT JOIN servers ON servers.server_id = dest_server_id
    GROUP BY job_id, origin
)
SELECT job_id, kind, principal_name, role_name, permission_name, state_desc, securable_class,
       securable_name, column_name, owner_login, origin
FROM offered o
WHERE origin = 'source' OR owner_login IS NOT NULL OR (
    EXISTS (FROM present p WHERE p.job_id = o.job_id AND name = principal_name) AND (
        EXISTS (FROM present p WHERE p.job_id = o.job_id AND name = role_name)
        OR EXISTS (
            FROM targets t
            WHERE t.job_id = o.job_id AND class = securable_class
              AND '[' || lower(name) || ']' = securable_name
              AND (column_name IS NULL OR list_contains(t.columns, column_name))
        )
    )
)
QUALIFY origin = min(origin) OVER (
    PARTITION BY job_id, kind, principal_name, role_name, permission_name, securable_class,
                 securable_name, column_name
)
