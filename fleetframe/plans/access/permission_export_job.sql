WITH principals AS (
    SELECT *,
           lower(principal_name) IN ('dbo', 'guest', 'sys', 'information_schema', 'public')
               AS is_system,
           NOT (is_system OR is_fixed_role OR principal_name LIKE '##%') AS is_own,
           list(principal_no) OVER (PARTITION BY server_id, db_name) AS numbers
    FROM db_principals
), entries(server_id, db_name, kind) AS (
    SELECT server_id, db_name, if(is_own, 'principal', NULL) FROM principals
    UNION ALL
    SELECT server_id, db_name, 'membership'
    FROM (SELECT *, unnest(member_of) AS role_no FROM principals)
    WHERE NOT is_system AND list_contains(numbers, role_no)
    UNION ALL
    SELECT server_id, db_name, if(CASE class_desc
        WHEN 'DATABASE' THEN true
        WHEN 'DATABASE_PRINCIPAL' THEN list_contains(numbers, major_no)
        WHEN 'OBJECT_OR_COLUMN' THEN schema_name IS NOT NULL
        ELSE securable_name IS NOT NULL END, 'grant', 'rejected')
    FROM (SELECT *, grantee_no AS principal_no FROM db_permissions)
    JOIN principals USING (server_id, db_name, principal_no)
    LEFT JOIN db_securables USING (server_id, db_name, class_desc, major_no)
    WHERE is_own
    UNION ALL
    SELECT DISTINCT server_id, db_name, 'owner'
    FROM principals p JOIN servers USING (server_id)
    WHERE lower(principal_name) = 'dbo'
      AND [l.sid = p.sid AND l.login_name <> '' FOR l IN logins].list_bool_or()
)
SELECT server_id, db_name,
       count(*) FILTER (kind = 'principal') AS principal_count,
       count(*) FILTER (kind = 'membership') AS membership_count,
       count(*) FILTER (kind = 'grant') AS grant_count,
       count(*) FILTER (kind = 'rejected') AS rejected_count,
       count(*) FILTER (kind = 'owner') AS owner_count
FROM entries
GROUP BY server_id, db_name
