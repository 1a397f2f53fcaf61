-- Week-over-week change of users, events and sessions.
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
p AS (SELECT *, CASE WHEN date BETWEEN DATE '2024-06-23' AND DATE '2024-06-30' THEN 'cur'
                     WHEN date BETWEEN DATE '2024-06-16' AND DATE '2024-06-22' THEN 'prev' END AS period FROM ev),
m AS (SELECT project_id,
    count(DISTINCT user_id) FILTER (WHERE period = 'cur') AS dau_c, count(DISTINCT user_id) FILTER (WHERE period = 'prev') AS dau_p,
    count(*) FILTER (WHERE period = 'cur') AS ev_c, count(*) FILTER (WHERE period = 'prev') AS ev_p,
    count(DISTINCT session_id) FILTER (WHERE period = 'cur' AND session_id <> '') AS s_c,
    count(DISTINCT session_id) FILTER (WHERE period = 'prev' AND session_id <> '') AS s_p
  FROM p WHERE period IS NOT NULL GROUP BY project_id),
u AS (SELECT project_id, 'dau' AS metric, dau_c AS c, dau_p AS pv FROM m UNION ALL
      SELECT project_id, 'events', ev_c, ev_p FROM m UNION ALL SELECT project_id, 'sessions', s_c, s_p FROM m),
r AS (SELECT *, round(100.0 * (c - pv) / pv, 1) AS change_pct FROM u WHERE pv > 0),
vt AS (SELECT project_id, metric,
  CASE WHEN abs(change_pct) > 50 THEN 'critical' WHEN abs(change_pct) > 30 THEN 'warning' ELSE 'info' END AS severity,
  CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS direction, change_pct,
  CAST(c AS BIGINT) AS current_value, CAST(pv AS BIGINT) AS previous_value FROM r WHERE abs(change_pct) >= 5)
SELECT * FROM vt
