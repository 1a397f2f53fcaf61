-- Project churn advice from high-risk users' events.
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
tiers AS (SELECT project_id, user_id, model, probability,
    CASE WHEN probability >= 0.7 THEN 'high' WHEN probability >= 0.3 THEN 'medium' ELSE 'low' END AS risk_level,
    greatest(probability, 1 - probability) AS certainty,
    CASE WHEN greatest(probability, 1 - probability) >= 0.85 THEN 'high' WHEN greatest(probability, 1 - probability) >= 0.65 THEN 'medium' ELSE 'low' END AS confidence
  FROM scored_users WHERE model = 'sequence'),
cnt AS (SELECT project_id, count(*) AS users, count(*) FILTER (WHERE risk_level = 'high') AS high FROM tiers GROUP BY 1),
hc AS (SELECT e.project_id, e.event_name, count(*) AS n FROM ev e JOIN tiers t ON t.project_id = e.project_id AND t.user_id = e.user_id AND t.risk_level = 'high' GROUP BY ALL),
top AS (SELECT project_id, list(event_name ORDER BY n DESC, event_name COLLATE "C") AS l FROM hc GROUP BY 1)
SELECT cnt.project_id, coalesce(top.l[1:8], []) AS top_events,
  coalesce(list_filter(top.l[1:5], lambda x: x IN ('exit', 'purchase', 'search', 'add_to_cart', 'view_product')), []) AS actions,
  CASE WHEN high = 0 THEN 'all_clear' WHEN high > 0.3 * users THEN 'warning' ELSE 'normal' END AS status
FROM cnt LEFT JOIN top USING (project_id)
