-- Week-over-week change of the session bounce rate in points.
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
s AS (SELECT project_id, period, session_id, count(*) AS n,
        max(epoch_us(timestamp) // 1000000) - min(epoch_us(timestamp) // 1000000) AS dur
      FROM p WHERE period IS NOT NULL AND session_id <> '' GROUP BY ALL),
b AS (SELECT project_id,
  coalesce(round(100.0 * count(*) FILTER (WHERE period = 'cur' AND n = 1) / nullif(count(*) FILTER (WHERE period = 'cur'), 0), 1), 0.0) AS cr,
  coalesce(round(100.0 * count(*) FILTER (WHERE period = 'prev' AND n = 1) / nullif(count(*) FILTER (WHERE period = 'prev'), 0), 1), 0.0) AS pr
  FROM s GROUP BY project_id),
bt AS (SELECT project_id, CASE WHEN abs(round(cr - pr, 1)) > 5 THEN 'warning' ELSE 'info' END AS severity,
  CASE WHEN round(cr - pr, 1) > 0 THEN 'up' ELSE 'down' END AS direction,
  round(cr - pr, 1) AS change_points, cr AS current_rate, pr AS previous_rate
  FROM b WHERE pr > 0 AND abs(round(cr - pr, 1)) > 2)
SELECT * FROM bt
