-- Today's event count against the last 30 zero-filled days.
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
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) t(d)),
pr AS (SELECT DISTINCT project_id FROM event_log),
daily AS (SELECT pr.project_id, days.date, (SELECT count(*) FROM ev WHERE ev.project_id = pr.project_id AND ev.date = days.date) AS n FROM pr, days),
st AS (SELECT project_id, avg(n) AS mean, stddev_samp(n) AS sd, max(n) FILTER (WHERE date = DATE '2024-06-30') AS today FROM daily GROUP BY project_id),
vs AS (SELECT project_id, CASE WHEN abs(today - mean) > 3.5 * sd THEN 'critical' ELSE 'warning' END AS severity,
  CASE WHEN today > mean THEN 'up' ELSE 'down' END AS direction, CAST(today AS BIGINT) AS today_count,
  round(mean, 1) AS mean_value, round(sd, 1) AS std_dev, round((today - mean) / sd, 2) AS z_score
  FROM st WHERE sd > 0 AND abs(today - mean) > 2.5 * sd)
SELECT * FROM vs
