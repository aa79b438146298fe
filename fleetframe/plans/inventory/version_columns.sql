WITH parted AS (
    SELECT server_id, [
        try_cast(part AS INTEGER)
        FOR part IN string_split(regexp_extract(product_version, '^[0-9]+(\.[0-9]+){0,3}'), '.')
    ] AS parts
    FROM servers
)
SELECT server_id, parts[1] AS major, parts[2] AS minor, parts[3] AS build, parts[4] AS revision,
       (major::DECIMAL(30, 8) + coalesce(minor, 0) * 0.01 + coalesce(build, 0) * 0.000001
           + coalesce(revision, 0) * 0.00000001)::DECIMAL(18, 8) AS version_number
FROM parted
