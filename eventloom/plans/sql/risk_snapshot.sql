-- Nightly churn snapshot rows for 2024-06-30.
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
last AS (SELECT e.project_id, e.user_id, CAST(floor((epoch_us(TIMESTAMPTZ '2024-06-30 23:59:59.999999+00') - epoch_us(max(e.timestamp))) / 86400000000) AS INTEGER) AS idle_days
  FROM ev e JOIN tiers USING (project_id, user_id) GROUP BY ALL),
fe AS (SELECT e.* FROM ev e JOIN tiers USING (project_id, user_id)
  QUALIFY row_number() OVER (PARTITION BY e.project_id, e.user_id ORDER BY e.timestamp, e.event_id) <= 100),
c AS (SELECT project_id, user_id, count(*) AS n, count(*) FILTER (WHERE event_name = 'exit') AS ex,
    count(*) FILTER (WHERE event_name = 'purchase') AS pu, count(*) FILTER (WHERE event_name IN ('$pageview', 'pageview')) AS pv,
    count(*) FILTER (WHERE event_name = 'search') AS se, count(*) FILTER (WHERE event_name = 'add_to_cart') AS ca,
    count(*) FILTER (WHERE event_name = 'signup') AS si FROM fe GROUP BY ALL),
sg AS (SELECT t.project_id, t.user_id, last.idle_days, list_filter([
    CASE WHEN last.idle_days >= 30 THEN 'idle_30d' WHEN last.idle_days >= 14 THEN 'idle_14d' END,
    CASE WHEN coalesce(c.ex, 0) > 0.15 * coalesce(c.n, 0) THEN 'high_exit_rate' END,
    CASE WHEN coalesce(c.pu, 0) > 0 AND coalesce(c.pv, 0) = 0 THEN 'purchase_without_pageview' END,
    CASE WHEN coalesce(c.se, 0) >= 3 THEN 'frequent_search' END,
    CASE WHEN coalesce(c.ca, 0) > 0 AND coalesce(c.pu, 0) = 0 THEN 'cart_abandoned' END,
    CASE WHEN coalesce(c.si, 0) > 0 AND coalesce(c.n, 0) <= 5 THEN 'new_signup_low_activity' END,
    CASE WHEN t.risk_level = 'high' THEN 'high_risk' WHEN t.risk_level = 'medium' THEN 'medium_risk' END], lambda x: x IS NOT NULL) AS l
  FROM tiers t LEFT JOIN last USING (project_id, user_id) LEFT JOIN c USING (project_id, user_id)),
sug AS (SELECT project_id, user_id, idle_days, CASE WHEN len(l) = 0 THEN ['stable'] ELSE l END AS suggestions FROM sg),
coh AS (SELECT project_id, count(*) AS cohort_size FROM tiers GROUP BY 1),
ue AS (SELECT e.project_id, e.user_id, e.event_name, count(*) AS n FROM ev e JOIN tiers USING (project_id, user_id) GROUP BY ALL),
tot AS (SELECT project_id, user_id, sum(n) AS total FROM ue GROUP BY ALL),
tl AS (SELECT project_id, user_id, list({'name': event_name, 'count': CAST(n AS BIGINT)} ORDER BY n DESC, event_name COLLATE "C") AS l FROM ue GROUP BY ALL),
prof AS (SELECT t.project_id, t.user_id, CAST(coh.cohort_size AS BIGINT) AS cohort_size, last.idle_days,
    CAST(coalesce(tot.total, 0) AS BIGINT) AS total_events, coalesce(tl.l[1:10], []) AS top_events,
    CAST(NULL AS STRUCT(event VARCHAR, pct DOUBLE)[]) AS attributions
  FROM tiers t JOIN coh USING (project_id) LEFT JOIN last USING (project_id, user_id) LEFT JOIN tot USING (project_id, user_id)
  LEFT JOIN tl USING (project_id, user_id))
SELECT t.project_id, DATE '2024-06-30' AS snapshot_date, t.user_id, t.probability AS churn_probability, t.risk_level,
  p.total_events, '[]' AS shap_explanation, to_json(s.suggestions)::VARCHAR AS suggestions, t.confidence,
  t.certainty AS confidence_score, p.cohort_size, CAST(p.idle_days AS BIGINT) AS last_active_days, 'sequence' AS model_version
FROM tiers t LEFT JOIN prof p USING (project_id, user_id) LEFT JOIN sug s USING (project_id, user_id)
