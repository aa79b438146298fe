SELECT sql_text, count(*) AS estimated_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM request_polls
WHERE sql_text <> ''
GROUP BY sql_text
QUALIFY estimated_requests * 200 >= total_requests
