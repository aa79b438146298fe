SELECT server_id, db_name, min(polled_at) OVER (PARTITION BY server_id, db_name) AS first_polled_at,
       polled_at AS last_polled_at, db_state, used_pages, txn_count
FROM db_polls
QUALIFY row_number() OVER (PARTITION BY server_id, db_name ORDER BY polled_at DESC) = 1
