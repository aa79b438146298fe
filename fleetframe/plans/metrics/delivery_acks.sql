WITH lines AS (
    SELECT run_id, batch_no,
           nullif(regexp_extract(message, '(?i)answer[^\[]([^\n]+)', 1), '') AS answer
    FROM (SELECT DISTINCT * FROM run_logs)
    WHERE batch_no IS NOT NULL
), replies AS (
    SELECT *, CASE WHEN json_valid(answer) AND regexp_matches(answer, '^\s*\[\s*\{')
                   THEN answer END AS reply
    FROM lines
), counters AS (
    SELECT *, [
        try_cast(regexp_extract(
            json_extract_string(reply, '$[0].info'), name || ': ([0-9]{1,9})([^0-9]|$)', 1
        ) AS BIGINT)
        FOR name IN ['processed', 'failed', 'total']
    ] AS numbers
    FROM replies
)
SELECT run_id, batch_no, count(answer) AS answers,
       CASE WHEN count(answer) = 0 THEN 'no_answer'
            WHEN count(reply) < count(answer) THEN 'bad_answer'
            WHEN count(*) FILTER (lower(json_extract_string(reply, '$[0].response')) = 'success')
                 < count(answer) THEN 'not_success'
            ELSE 'success' END AS status,
       sum(numbers[1])::BIGINT AS processed, sum(numbers[2])::BIGINT AS failed,
       sum(numbers[3])::BIGINT AS total
FROM counters
GROUP BY run_id, batch_no
