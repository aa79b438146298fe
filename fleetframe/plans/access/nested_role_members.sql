WITH RECURSIVE direct AS (
    SELECT DISTINCT server_id, db_name, member_no, principal_no AS role_no
    FROM (
        SELECT server_id, db_name, p.principal_no AS member_no, unnest(member_of) AS principal_no
        FROM db_principals p
    ) SEMI JOIN db_principals USING (server_id, db_name, principal_no)
), chains(server_id, db_name, member_no, role_no, path) AS (
    SELECT *, [member_no] FROM direct WHERE member_no <> role_no
    UNION ALL
    SELECT c.server_id, c.db_name, c.member_no, d.role_no, list_append(path, c.role_no)
    FROM chains c JOIN direct d
        ON d.server_id = c.server_id AND d.db_name = c.db_name AND d.member_no = c.role_no
    WHERE NOT list_contains(path, d.role_no) AND d.role_no <> c.role_no
)
SELECT c.server_id, c.db_name, member_no, role_no, m.principal_name AS member_name,
       r.principal_name AS role_name, min(len(path))::INTEGER AS hops
FROM chains c
JOIN db_principals m ON m.server_id = c.server_id AND m.db_name = c.db_name
    AND m.principal_no = member_no
JOIN db_principals r ON r.server_id = c.server_id AND r.db_name = c.db_name
    AND r.principal_no = role_no
GROUP BY ALL
