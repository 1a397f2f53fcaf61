-- Unordered category funnel per stored definition, 2024-05-31..2024-06-30.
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
named AS (SELECT DISTINCT project_id, event_name, category FROM event_mappings WHERE used_in_funnel AND category <> 'unknown'),
uc AS (SELECT DISTINCT ev.project_id, ev.user_id, n.category FROM ev JOIN named n USING (project_id, event_name)
       WHERE ev.user_id <> '' AND ev.date BETWEEN DATE '2024-05-31' AND DATE '2024-06-30'),
steps AS (SELECT d.project_id, d.funnel_id, CAST(s.i - 1 AS INTEGER) AS step_order, d.steps[s.i] AS step_name
          FROM funnel_definitions d, generate_series(1, len(d.steps)) s(i)
          WHERE d.project_id IN (SELECT project_id FROM event_mappings)),
st AS (SELECT s.*, EXISTS (SELECT 1 FROM named n WHERE n.project_id = s.project_id AND n.category = s.step_name) AS has_names FROM steps s),
first_named AS (SELECT funnel_id, bool_or(has_names) FILTER (WHERE step_order = 0) AS ok FROM st GROUP BY funnel_id),
users AS (SELECT DISTINCT s.funnel_id, u.user_id FROM st s JOIN uc u ON u.project_id = s.project_id),
-- a user counts at step k when it has every named category of steps 0..k
cnt AS (SELECT s.project_id, s.funnel_id, s.step_order, s.step_name,
  (SELECT count(*) FROM users u WHERE u.funnel_id = s.funnel_id AND (SELECT ok FROM first_named f WHERE f.funnel_id = s.funnel_id)
     AND NOT EXISTS (SELECT 1 FROM st r WHERE r.funnel_id = s.funnel_id AND r.step_order <= s.step_order AND r.has_names
                     AND NOT EXISTS (SELECT 1 FROM uc x WHERE x.project_id = r.project_id AND x.user_id = u.user_id AND x.category = r.step_name))) AS c
  FROM st s),
cf AS (SELECT project_id, funnel_id, step_order, step_name, CAST(c AS BIGINT) AS count,
  CASE WHEN coalesce(lag(c) OVER w, c) = 0 THEN 0.0 ELSE round(100.0 * c / coalesce(lag(c) OVER w, c), 1) END AS conversion_rate,
  CASE WHEN first_value(c) OVER w2 = 0 THEN 0.0 ELSE round(100.0 * last_value(c) OVER w2 / first_value(c) OVER w2, 1) END AS overall_rate
  FROM cnt WINDOW w AS (PARTITION BY funnel_id ORDER BY step_order),
                  w2 AS (PARTITION BY funnel_id ORDER BY step_order ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT * FROM cf
