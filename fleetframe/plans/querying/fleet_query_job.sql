WITH parted AS (
    SELECT server_id, server_name, [
        try_cast(part AS INTEGER)::HUGEINT
        FOR part IN string_split(regexp_extract(product_version, '^[0-9]+(\.[0-9]+){0,3}'), '.')
    ] AS parts
    FROM servers
    WHERE lower(list_max([p.prop_value FOR p IN props IF lower(p.prop_name) = 'environment']))
          = 'prod'
), targets AS (
    SELECT server_id, server_name,
           parts[1] * 100000000 + coalesce(parts[2], 0) * 1000000
               + coalesce(parts[3], 0) * 100 + coalesce(parts[4], 0) AS number,
           CASE WHEN server_name = '' THEN 'no_instance'
                WHEN number IS NULL THEN 'unknown_version'
                WHEN number < 1050250000 THEN 'below_min'
                WHEN number > 1400999900 THEN 'above_max'
                ELSE 'ok' END AS status
    FROM parted
), results AS (
    SELECT server_id, 'ok' AS status, type_desc, count(*) AS files,
           sum(size_pages)::BIGINT AS size_pages
    FROM db_files GROUP BY server_id, type_desc
)
SELECT server_id, server_name AS connection_name, status, type_desc, files, size_pages
FROM targets LEFT JOIN results USING (server_id, status)
