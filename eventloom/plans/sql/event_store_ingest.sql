-- Events decoded from the topic, one per key, first delivery time.
WITH m AS (SELECT * FROM topic_messages WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
d AS (SELECT coalesce(json_extract_string(value, '$.event_id'), '') AS event_id,
    coalesce(TRY_CAST(json_extract(value, '$.project_id') AS BIGINT), 0) AS project_id,
    coalesce(json_extract_string(value, '$.user_id'), '') AS user_id,
    coalesce(json_extract_string(value, '$.event_name'), '') AS event_name,
    CASE WHEN json_type(value, '$.properties') = 'VARCHAR' THEN json_extract_string(value, '$.properties')
         WHEN json_type(value, '$.properties') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(value, '$.properties') AS VARCHAR)
         ELSE '{}' END AS properties,
    coalesce(json_extract_string(value, '$.ip_address'), '') AS ip_address,
    coalesce(json_extract_string(value, '$.user_agent'), '') AS user_agent,
    coalesce(CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.timestamp')), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(value, '$.timestamp')) AS TIMESTAMPTZ) END, "timestamp") AS ts,
    "timestamp" AS published_at
  FROM m),
e AS (SELECT event_id, project_id, user_id, ts AS timestamp, arg_min(event_name, published_at) AS event_name,
    arg_min(properties, published_at) AS properties, arg_min(ip_address, published_at) AS ip_address,
    arg_min(user_agent, published_at) AS user_agent, min(published_at) AS created_at
  FROM d GROUP BY event_id, project_id, user_id, ts)
SELECT event_id, project_id, user_id, event_name, properties, ip_address, user_agent, timestamp, created_at FROM e
