SELECT server_id, polled_at, count(*) AS entries,
       '{"data":[' || string_agg(
           '{"{#DB_NAME}":' || to_json(db_name)::VARCHAR
               || ',"{#DB_STATE}":"' || coalesce(db_state::VARCHAR, '') || '"}',
           ',' ORDER BY db_name
       ) || ']}' AS document
FROM (SELECT DISTINCT * FROM db_polls)
GROUP BY server_id, polled_at
