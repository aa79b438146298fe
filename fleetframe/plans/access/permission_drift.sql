WITH entries AS (
    SELECT server_id, db_name, lower(principal_name) AS principal_name,
           lower(schema_name) AS schema_name, lower(securable_name) AS securable_name,
           permission_name, state_desc
    FROM (SELECT *, grantee_no AS principal_no FROM db_permissions)
    JOIN db_principals USING (server_id, db_name, principal_no)
    JOIN db_securables s USING (server_id, db_name, class_desc, major_no)
    WHERE class_desc = 'OBJECT_OR_COLUMN' AND minor_no = 0 AND s.schema_name IS NOT NULL
), jobs AS (
    FROM copy_jobs
    WHERE EXISTS (FROM db_principals WHERE server_id = source_server_id AND db_name = source_db)
      AND EXISTS (FROM db_principals WHERE server_id = dest_server_id AND db_name = dest_db)
), in_source AS (
    SELECT job_id, entries.* EXCLUDE (server_id, db_name)
    FROM jobs JOIN entries ON server_id = source_server_id AND db_name = source_db
), in_destination AS (
    SELECT job_id, entries.* EXCLUDE (server_id, db_name)
    FROM jobs JOIN entries ON server_id = dest_server_id AND db_name = dest_db
)
SELECT *, 'source' AS only_in FROM (FROM in_source EXCEPT FROM in_destination)
UNION ALL
SELECT *, 'destination' FROM (FROM in_destination EXCEPT FROM in_source)
