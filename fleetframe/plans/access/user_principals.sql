SELECT server_id, db_name, principal_no, principal_name, type_desc,
       list_min([l.login_name FOR l IN logins IF l.sid = p.sid AND l.login_name <> ''])
           AS login_name,
       'IF USER_ID(''' || principal_name || ''') IS NULL EXEC(''CREATE ' || CASE
           WHEN type_desc = 'DATABASE_ROLE' THEN 'ROLE [' || principal_name || ']'')'
           WHEN login_name IS NULL THEN 'USER [' || principal_name
               || '] WITHOUT LOGIN'') ELSE EXEC(''/*MAPPED LOGIN IS EMPTY*/'')'
           ELSE 'USER [' || principal_name || '] FROM LOGIN [' || login_name || ']'') ELSE EXEC('''
               || 'ALTER USER [' || principal_name || '] WITH LOGIN = [' || login_name || ']'')'
       END AS statement_text
FROM db_principals p LEFT JOIN servers USING (server_id)
WHERE NOT is_fixed_role AND principal_name NOT LIKE '##%'
  AND lower(principal_name) NOT IN ('dbo', 'guest', 'sys', 'information_schema', 'public')
