WITH principals AS (
    SELECT *, replace(principal_name, $$'$$, $$''$$) AS in_quotes,
           replace(in_quotes, ']', ']]') AS name,
           replace(replace(login_name, $$'$$, $$''$$), ']', ']]') AS login
    FROM ${user_principals}
), statements AS (
    SELECT server_id, db_name, 0 AS section,
           $$IF USER_ID('$$ || in_quotes || $$') IS NULL EXEC('CREATE $$ || CASE
               WHEN type_desc = 'DATABASE_ROLE' THEN 'ROLE [' || name || $$]')$$
               WHEN login IS NULL THEN 'USER [' || name
                   || $$] WITHOUT LOGIN') ELSE EXEC('/*MAPPED LOGIN IS EMPTY*/')$$
               ELSE 'USER [' || name || '] FROM LOGIN [' || login || $$]') ELSE EXEC('ALTER USER [$$
                   || name || '] WITH LOGIN = [' || login || $$]')$$
           END AS statement_text
    FROM principals
    UNION ALL
    SELECT server_id, db_name, 1,
           $$EXEC sp_addrolemember '$$ || replace(role_name, $$'$$, $$''$$) || $$','$$
           || replace(member_name, $$'$$, $$''$$) || $$';$$
    FROM ${role_membership}
    UNION ALL
    SELECT server_id, db_name, 2,
           if(state_desc = 'GRANT_WITH_GRANT_OPTION', 'GRANT', state_desc) || ' ' || permission_name
           || if(securable_class = 'DATABASE', '',
                 ' ON ' || securable_class || '::' || securable_name)
           || if(column_name <> '', '([' || replace(column_name, ']', ']]') || '])', '')
           || ' TO [' || replace(principal_name, ']', ']]') || ']'
           || if(state_desc = 'GRANT_WITH_GRANT_OPTION', ' WITH GRANT OPTION', '')
    FROM ${permission_resolve}
    UNION ALL
    SELECT server_id, db_name, 3,
           'ALTER AUTHORIZATION ON DATABASE::[' || replace(db_name, ']', ']]') || '] TO ['
           || replace(owner_login, ']', ']]') || ']'
    FROM ${database_owners}
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY server_id, db_name ORDER BY section, statement_text)
                  AS position
    FROM statements WHERE statement_text IS NOT NULL
)
SELECT server_id, db_name, (position - 1) // 20000 AS part_no,
       string_agg(statement_text || E'\r\nGO\r\n', '' ORDER BY position) AS script_text
FROM numbered GROUP BY ALL
