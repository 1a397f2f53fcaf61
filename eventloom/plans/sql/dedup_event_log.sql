-- One row per event key, the latest insert.
SELECT event_id, project_id, user_id, event_name, properties, ip_address, user_agent, timestamp, created_at
FROM event_log
QUALIFY row_number() OVER (PARTITION BY project_id, user_id, timestamp, event_id ORDER BY created_at DESC) = 1
