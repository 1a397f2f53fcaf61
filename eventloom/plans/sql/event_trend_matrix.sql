WITH trends AS (
-- Events per date and exact name, 2024-06-23..2024-06-30.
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
SELECT project_id, date, event_name, CAST(count(*) AS BIGINT) AS count
FROM ev WHERE date BETWEEN DATE '2024-06-23' AND DATE '2024-06-30' GROUP BY ALL
), names AS (
  SELECT DISTINCT project_id, event_name FROM trends WHERE event_name <> 'exit'
), days AS (
  SELECT DISTINCT project_id, date FROM trends
), filled AS (
  SELECT d.project_id, d.date, n.event_name, coalesce(t."count", 0) AS n
  FROM days d LEFT JOIN names n USING (project_id) LEFT JOIN trends t USING (project_id, date, event_name)
)
SELECT project_id, date,
       coalesce(map_from_entries(list((event_name, n)) FILTER (event_name IS NOT NULL)), MAP {}) AS counts
FROM filled GROUP BY project_id, date
