WITH instances AS (
    SELECT server_id, server_name AS connection_name, product_version FROM servers
    UNION ALL
    SELECT -1, 'central', NULL
), numbered AS (
    SELECT *, [
        try_cast(part AS INTEGER)::HUGEINT
        FOR part IN string_split(regexp_extract(product_version, '^[0-9]+(\.[0-9]+){0,3}'), '.')
    ] AS parts,
    parts[1] * 100000000 + coalesce(parts[2], 0) * 1000000
        + coalesce(parts[3], 0) * 100 + coalesce(parts[4], 0) AS number
    FROM instances
)
SELECT server_id, connection_name, product_version,
       CASE WHEN connection_name = '' THEN 'no_instance'
            WHEN number IS NULL THEN 'unknown_version'
            WHEN number < 1100000000 THEN 'below_min'
            WHEN number > 1500999900 THEN 'above_max'
            ELSE 'ok' END AS status
FROM numbered
