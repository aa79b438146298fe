WITH documents AS (
    SELECT look_id, [
        regexp_extract(line, '## \[?(\d+\.\d+\.\d+)\]? - (\d{4}-\d{2}-\d{2})', ['version', 'day'])
        FOR line IN regexp_split_to_array(file_text, '\r\n|\n|\r')
    ].list_filter(lambda heading: heading.version <> '') AS headings
    FROM share_files WHERE file_path ILIKE '%changelog.md'
)
SELECT look_id, release_no::INTEGER AS release_no, heading.version,
       CASE WHEN heading.day >= '0001' THEN try_cast(heading.day AS DATE) END AS release_date
FROM (
    SELECT look_id, generate_subscripts(headings, 1) AS release_no, unnest(headings) AS heading
    FROM documents
)
