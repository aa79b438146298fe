WITH RECURSIVE subtree(top, server_group_id) AS (
    SELECT server_group_id, server_group_id FROM server_groups
    UNION
    SELECT top, child.server_group_id
    FROM subtree JOIN server_groups child ON child.parent_id = subtree.server_group_id
)
SELECT top AS server_group_id, count(DISTINCT subtree.server_group_id) AS group_count,
       count(DISTINCT server_id) AS server_count,
       count(DISTINCT (server_id, db_name)) FILTER (db_name IS NOT NULL) AS database_count,
       coalesce(sum(size_pages), 0)::BIGINT AS size_pages,
       coalesce(sum(size_pages - used_pages) FILTER (size_pages > used_pages), 0)::BIGINT
           AS reclaimable_pages
FROM subtree LEFT JOIN servers USING (server_group_id) LEFT JOIN db_files USING (server_id)
GROUP BY top
