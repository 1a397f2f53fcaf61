-- Missing columns, empty table and null counts of track_requests.
WITH n AS (SELECT count(*) AS rows, count(*) FILTER (WHERE request_id IS NULL) AS n_request_id, count(*) FILTER (WHERE received_at IS NULL) AS n_received_at, count(*) FILTER (WHERE remote_addr IS NULL) AS n_remote_addr, count(*) FILTER (WHERE user_agent IS NULL) AS n_user_agent, count(*) FILTER (WHERE api_key IS NULL) AS n_api_key, count(*) FILTER (WHERE event IS NULL) AS n_event, count(*) FILTER (WHERE user_id IS NULL) AS n_user_id, count(*) FILTER (WHERE properties IS NULL) AS n_properties, count(*) FILTER (WHERE timestamp IS NULL) AS n_timestamp FROM track_requests)
SELECT 'missing_column' AS problem, 'project_id' AS "column", CAST(0 AS BIGINT) AS count
UNION ALL SELECT 'empty_table', NULL, 0 FROM n WHERE rows = 0
UNION ALL SELECT 'nulls', 'request_id', n_request_id FROM n WHERE n_request_id > 0
UNION ALL SELECT 'nulls', 'received_at', n_received_at FROM n WHERE n_received_at > 0
UNION ALL SELECT 'nulls', 'remote_addr', n_remote_addr FROM n WHERE n_remote_addr > 0
UNION ALL SELECT 'nulls', 'user_agent', n_user_agent FROM n WHERE n_user_agent > 0
UNION ALL SELECT 'nulls', 'api_key', n_api_key FROM n WHERE n_api_key > 0
UNION ALL SELECT 'nulls', 'event', n_event FROM n WHERE n_event > 0
UNION ALL SELECT 'nulls', 'user_id', n_user_id FROM n WHERE n_user_id > 0
UNION ALL SELECT 'nulls', 'properties', n_properties FROM n WHERE n_properties > 0
UNION ALL SELECT 'nulls', 'timestamp', n_timestamp FROM n WHERE n_timestamp > 0
