WITH sides AS (
    SELECT job_id, dest_server_id, unnest([false, true]) AS is_saved,
           unnest([source_server_id, dest_server_id]) AS server_id,
           unnest([source_db, dest_db]) AS db_name
    FROM copy_jobs
    WHERE keep_permissions
      AND EXISTS (
          FROM db_principals p WHERE p.server_id = source_server_id AND p.db_name = source_db
      )
), named AS (
    SELECT job_id, is_saved, lower(principal_name) AS name, type_desc,
           list_min([l.login_name FOR l IN logins IF l.sid = p.sid AND l.login_name <> '']) AS login
    FROM sides JOIN db_principals p USING (server_id, db_name)
    LEFT JOIN servers ON servers.server_id = dest_server_id
    WHERE NOT is_fixed_role AND name NOT LIKE '##%'
      AND name NOT IN ('dbo', 'guest', 'sys', 'information_schema', 'public')
    QUALIFY row_number() OVER (PARTITION BY job_id, is_saved, name ORDER BY principal_no) = 1
)
SELECT job_id, name AS principal_name,
       CASE WHEN source.type_desc IS NULL THEN 'created'
            WHEN 'DATABASE_ROLE' NOT IN (source.type_desc, saved.type_desc)
                 AND saved.login IS NOT NULL THEN 'remapped'
            ELSE 'kept' END AS outcome,
       coalesce(source.type_desc, saved.type_desc) AS type_desc,
       if(outcome = 'kept', source.login, saved.login) AS login_name
FROM (FROM named WHERE NOT is_saved) source
FULL JOIN (FROM named WHERE is_saved) saved USING (job_id, name)
