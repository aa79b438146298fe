SELECT server_id, db_name,
       min(list_min([l.login_name FOR l IN logins IF l.sid = p.sid AND l.login_name <> '']))
           FILTER (lower(principal_name) = 'dbo') AS owner_login,
       'ALTER AUTHORIZATION ON DATABASE::[' || db_name || '] TO [' || owner_login || ']'
           AS statement_text
FROM db_principals p LEFT JOIN servers USING (server_id)
GROUP BY server_id, db_name
