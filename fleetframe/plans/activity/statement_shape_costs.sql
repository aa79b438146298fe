WITH requests AS (
    SELECT DISTINCT * FROM request_polls WHERE session_no > 50 AND sql_text IS NOT NULL
), shaped AS (
    SELECT *,
           translate(regexp_replace(sql_text, $$'([^']|'')*('|\z)$$, '?', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           array_to_string([if(regexp_full_match(run, '[0-9]+|@.*'), '?', run)
               FOR run IN regexp_extract_all(lowered, '[a-z0-9_@]+|[^a-z0-9_@]+')], '') AS masked,
           regexp_replace(trim(regexp_replace(masked, '[ \t\r\n]+', ' ', 'g'), ' ;'),
                          '\?( *, *\?)+', '?', 'g') AS shape
    FROM requests
), costs AS (
    SELECT server_id, shape, count(*) AS requests, count(DISTINCT sql_text) AS distinct_texts,
           coalesce(sum(cpu_time), 0)::BIGINT AS cpu_ms,
           coalesce(sum(logical_reads), 0)::BIGINT AS total_reads
    FROM shaped WHERE shape <> '' GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY cpu_ms DESC, shape)::INT AS cpu_rank
FROM costs
