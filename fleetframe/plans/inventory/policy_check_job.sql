WITH checks(policy_name, server_id, holds) AS (
    SELECT 'files_off_c', server_id, physical_name NOT ILIKE 'c:%' FROM db_files
    UNION ALL
    SELECT 'files_log_capped', server_id, max_pages <> -1 FROM db_files WHERE type_desc = 'LOG'
    UNION ALL
    SELECT 'files_have_room', server_id, coalesce(used_pages < size_pages, false) FROM db_files
    UNION ALL
    SELECT 'disk_tenth_free', server_id, coalesce(free_bytes::HUGEINT * 10 >= capacity_bytes, false)
    FROM (SELECT DISTINCT * FROM disk_volumes) WHERE drive_type = 3
), wanted AS (
    SELECT server_id,
           unnest(['files_off_c', 'files_log_capped', 'files_have_room', 'disk_tenth_free'])
               AS policy_name
    FROM servers
)
SELECT policy_name, server_id, count(*) FILTER (NOT holds) = 0 AS passed, count(holds) AS checked,
       count(*) FILTER (NOT holds) AS failed
FROM wanted LEFT JOIN checks USING (policy_name, server_id)
GROUP BY policy_name, server_id
