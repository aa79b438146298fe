WITH requests AS (
    SELECT DISTINCT server_id, polled_at, session_no, request_no, list_filter(
        [trim(piece, E' \t\r\n') FOR piece IN string_split(coalesce(sql_text, ''), ';')],
        lambda piece: piece <> ''
    ) AS pieces
    FROM request_polls
)
SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1)::INTEGER AS statement_no,
       unnest(pieces) AS statement_text
FROM requests
UNION ALL
SELECT * EXCLUDE (pieces), 0, NULL FROM requests WHERE len(pieces) = 0
