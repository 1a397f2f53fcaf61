-- Churn labels from a 30-day observation and 30-day gap window.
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
,
f AS (SELECT project_id, user_id, min(timestamp) AS first_ts, min(timestamp) + INTERVAL 30 DAY AS obs_end FROM ev GROUP BY ALL),
lab0 AS (SELECT f.project_id, f.user_id, f.first_ts, f.obs_end,
    count(*) FILTER (WHERE e.timestamp <= f.obs_end) AS obs_events,
    count(*) FILTER (WHERE e.timestamp > f.obs_end AND e.timestamp <= f.obs_end + INTERVAL 30 DAY) AS later
  FROM f JOIN ev e USING (project_id, user_id) GROUP BY ALL),
lab AS (SELECT project_id, user_id, first_ts, obs_end, CAST(obs_events AS BIGINT) AS obs_events,
    CAST(CASE WHEN later = 0 THEN 1 ELSE 0 END AS INTEGER) AS churned,
    obs_end + INTERVAL 30 DAY <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00' AS label_mature
  FROM lab0 WHERE obs_events >= 3)
SELECT * FROM lab
