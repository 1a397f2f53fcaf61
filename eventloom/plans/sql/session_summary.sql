-- Session headline per project over 2024-05-31..2024-06-30.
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
, s AS (SELECT project_id, session_id, count(*) AS n,
    max(epoch_us(timestamp) // 1000000) - min(epoch_us(timestamp) // 1000000) AS dur,
    CAST(timezone('UTC', min(timestamp)) AS DATE) AS first_date
  FROM ev WHERE date BETWEEN DATE '2024-05-31' AND DATE '2024-06-30' AND session_id <> '' GROUP BY ALL),
a AS (SELECT project_id, count(*) AS total, round(avg(dur), 2) AS avg_d,
    round(100.0 * count(*) FILTER (WHERE n = 1) / count(*), 2) AS bounce,
    count(*) FILTER (WHERE first_date = DATE '2024-06-30') AS today FROM s GROUP BY ALL)
SELECT p.project_id, CAST(coalesce(a.total, 0) AS BIGINT) AS total_sessions,
  coalesce(a.avg_d, 0.0) AS avg_duration_seconds, coalesce(a.bounce, 0.0) AS bounce_rate,
  CAST(coalesce(a.today, 0) AS BIGINT) AS sessions_today
FROM (SELECT DISTINCT project_id FROM event_log) p LEFT JOIN a USING (project_id)
