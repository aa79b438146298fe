WITH records AS (
    SELECT DISTINCT run_id, seq, logged_at, coalesce(message, '') AS text,
           is_retain IS TRUE AS retains, is_flush IS TRUE AS flushes,
           CASE WHEN log_level <> '' THEN upper(log_level) NOT IN ('DEBUG', 'VERBOSE')
                ELSE lower(split_part(text, chr(10), 1)) NOT LIKE '_%command:%' END AS passes
    FROM run_logs
), stretches AS (
    SELECT *, sum(flushes::INTEGER) OVER (PARTITION BY run_id ORDER BY seq DESC) AS flushes_ahead
    FROM records
), marked AS (
    SELECT *, bool_or(retains) OVER (PARTITION BY run_id, flushes_ahead ORDER BY seq) AS is_held
    FROM stretches
)
SELECT run_id, max(seq) AS seq,
       strftime(arg_max(logged_at, seq), '%Y-%m-%d %H:%M:%S') || ' '
           || string_agg(text, E'\r\n' ORDER BY seq) FILTER (passes) AS log_line
FROM marked
WHERE flushes_ahead > 0 OR NOT is_held
GROUP BY run_id, is_held, if(is_held, flushes_ahead, marked.seq)
HAVING bool_or(passes)
