SELECT server_id, db_name, principal_name AS role_name, member_name,
       'EXEC sp_addrolemember ''' || role_name || ''',''' || member_name || ''';' AS statement_text
FROM (
    SELECT server_id, db_name, principal_name AS member_name, unnest(member_of) AS principal_no
    FROM db_principals
) JOIN db_principals USING (server_id, db_name, principal_no)
WHERE lower(member_name) NOT IN ('dbo', 'guest', 'sys', 'information_schema', 'public')
