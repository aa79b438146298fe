WITH RECURSIVE direct AS (
    SELECT server_id, db_name, grantee_no, principal_no AS role_no
    FROM (
        SELECT server_id, db_name, p.principal_no AS grantee_no, unnest(member_of) AS principal_no
        FROM db_principals p
    ) SEMI JOIN db_principals USING (server_id, db_name, principal_no)
), holders(server_id, db_name, principal_no, grantee_no) AS (
    SELECT server_id, db_name, u.principal_no, h.principal_no
    FROM db_principals u JOIN db_principals h USING (server_id, db_name)
    WHERE u.type_desc NOT IN ('DATABASE_ROLE', 'APPLICATION_ROLE')
      AND (h.principal_no = u.principal_no OR lower(h.principal_name) = 'public')
    UNION
    SELECT server_id, db_name, principal_no, role_no
    FROM holders JOIN direct USING (server_id, db_name, grantee_no)
)
SELECT server_id, db_name, principal_no, class_desc, major_no, minor_no, permission_name,
       bool_and(state_desc <> 'DENY') AS is_allowed, count(DISTINCT grantee_no) AS holder_count
FROM holders JOIN db_permissions USING (server_id, db_name, grantee_no)
WHERE state_desc IN ('GRANT', 'GRANT_WITH_GRANT_OPTION', 'DENY')
GROUP BY ALL
