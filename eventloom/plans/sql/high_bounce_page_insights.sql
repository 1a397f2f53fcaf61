-- Most viewed pages with under 1.5 views per session.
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
),
pg AS (SELECT project_id, url, count(*) AS views, count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS sessions FROM ev
  WHERE date BETWEEN DATE '2024-05-31' AND DATE '2024-06-30' AND event_name IN ('$pageview', 'pageview') AND url <> '' GROUP BY ALL),
t5 AS (SELECT * FROM pg QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY views DESC, url COLLATE "C") <= 5),
hb AS (SELECT project_id, url AS page, 'info' AS severity, CAST(views AS BIGINT) AS views, CAST(sessions AS BIGINT) AS sessions,
  round(views / sessions, 1) AS views_per_session FROM t5 WHERE sessions > 0 AND views / sessions < 1.5)
SELECT * FROM hb
