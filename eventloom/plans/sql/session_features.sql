-- Per-session features over all history.
WITH ev0 AS (
  SELECT DISTINCT event_id, project_id, user_id, event_name, properties, ip_address, user_agent, timestamp
  FROM event_log
),
ev1 AS (
  SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS date,
         CASE WHEN json_valid(properties) AND json_type(properties) = 'OBJECT' THEN properties END AS obj
  FROM ev0
),
ev AS (
  SELECT *,
    CASE WHEN json_type(obj, '$."$session_id"') = 'VARCHAR' THEN json_extract_string(obj, '$."$session_id"') ELSE '' END AS session_id,
    CASE WHEN json_type(obj, '$."$language"') = 'VARCHAR' THEN json_extract_string(obj, '$."$language"') ELSE '' END AS language,
    CASE WHEN json_type(obj, '$.url') = 'VARCHAR' THEN json_extract_string(obj, '$.url') ELSE '' END AS url,
    CASE WHEN json_type(obj, '$.device') = 'VARCHAR' THEN json_extract_string(obj, '$.device') ELSE '' END AS device,
    CASE WHEN json_type(obj, '$.browser') = 'VARCHAR' THEN json_extract_string(obj, '$.browser') ELSE '' END AS browser,
    CASE WHEN json_type(obj, '$."$revenue"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'HUGEINT') THEN CAST(json_extract(obj, '$."$revenue"') AS DOUBLE) END AS revenue,
    CASE WHEN json_type(obj, '$."$revenue_type"') = 'VARCHAR' THEN json_extract_string(obj, '$."$revenue_type"') ELSE '' END AS revenue_type,
    CASE WHEN json_type(obj, '$."$billing_period"') = 'VARCHAR' THEN json_extract_string(obj, '$."$billing_period"') ELSE '' END AS billing_period
  FROM ev1
)
SELECT project_id, session_id, arg_min(user_id, (timestamp, event_id)) AS user_id,
  CAST(count(*) AS BIGINT) AS event_count,
  (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS duration_seconds,
  count(*) = 1 AS bounced, CAST(count(DISTINCT url) FILTER (WHERE url <> '') AS BIGINT) AS unique_urls,
  bool_or(contains(event_name, 'purchase')) AS has_purchase
FROM ev WHERE session_id <> '' GROUP BY ALL
