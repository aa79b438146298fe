WITH documents AS (
    SELECT look_id, regexp_split_to_array(file_text, '\r\n|\n|\r') AS lines
    FROM share_files WHERE file_path ILIKE '%changelog.md'
), parsed AS (
    SELECT *,
           nullif(regexp_extract(message, '## \[?(\d+\.\d+\.\d+)\]? - \d{4}-\d{2}-\d{2}', 1), '')
               AS sets_version,
           if(sets_version IS NOT NULL, '', nullif(regexp_extract(
               message, '(?i)^### (added|changed|deprecated|removed|fixed|security)', 1
           ), '')) AS sets_group
    FROM (
        SELECT look_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS message
        FROM documents
    )
    WHERE message <> '' AND NOT regexp_matches(message, '^\[[^\]]+\]:')
)
SELECT look_id, line_no, last_value(sets_version IGNORE NULLS) OVER so_far AS version,
       last_value(sets_group IGNORE NULLS) OVER so_far AS change_group,
       regexp_extract(message, '^- \(([^)]+)\)', 1) AS component, message,
       count(sets_version) OVER so_far = 1 AS is_default
FROM parsed
WINDOW so_far AS (PARTITION BY look_id ORDER BY line_no)
QUALIFY version IS NOT NULL AND sets_group IS NULL
