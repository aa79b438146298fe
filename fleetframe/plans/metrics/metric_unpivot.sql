SELECT server_id, polled_at, 'db[' || db_name || ',' || name || ']' AS metric_key,
       coalesce(text, '0') AS metric_value
FROM db_polls, LATERAL (VALUES
    ('db_state', db_state::VARCHAR),
    ('is_read_only', CASE WHEN is_read_only THEN 'True' END),
    ('log_reuse_wait', nullif(log_reuse_wait, '')),
    ('log_used_pct', nullif(log_used_pct, 0)::VARCHAR),
    ('used_pages', used_pages::VARCHAR),
    ('txn_count', txn_count::VARCHAR)
) AS data(name, text)
