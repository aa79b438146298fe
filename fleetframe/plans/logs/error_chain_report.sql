WITH failures AS (
    SELECT DISTINCT run_id, seq, [e FOR e IN error_chain IF e IS NOT NULL] AS causes FROM run_logs
), placed AS (
    SELECT *, last_value(if(cause.line_no IS NOT NULL, cause, NULL) IGNORE NULLS) OVER (
        PARTITION BY run_id, seq ORDER BY n
    ) AS place, ['MSSQL_ERROR: ' || e FOR e IN cause.sql_errors IF e IS NOT NULL] AS server_errors
    FROM (
        SELECT run_id, seq, unnest(causes) AS cause, generate_subscripts(causes, 1) AS n
        FROM failures
    )
)
SELECT run_id, seq, count(*)::INTEGER AS depth,
       arg_max(
           if(len(server_errors) > 0, array_to_string(server_errors, E'\r\n\r\n'),
              coalesce(cause.message, '')), n
       ) AS root_report,
       string_agg(concat(
           'ERROR EXCEPTON_CHAIN .', n, ': [', place.line_no, ',', place.column_no, '][',
           place.invocation, '|', place.command, '] ', trim(place.code, E' \t\r\n'),
           ': ', cause.message
       ), E'\r\n' ORDER BY n) AS chain_report
FROM placed
GROUP BY run_id, seq
