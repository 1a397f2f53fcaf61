-- All insight rules ranked per project by severity, rule order and key.
WITH r0 AS (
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
),
r1 AS (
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
),
r2 AS (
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
d AS (SELECT project_id, coalesce(round(avg(dur) FILTER (WHERE period = 'cur'), 1), 0.0) AS cm,
        coalesce(round(avg(dur) FILTER (WHERE period = 'prev'), 1), 0.0) AS pm FROM s WHERE dur > 0 GROUP BY project_id),
dt AS (SELECT project_id, 'info' AS severity, CASE WHEN round(100.0 * (cm - pm) / pm, 1) > 0 THEN 'up' ELSE 'down' END AS direction,
  round(100.0 * (cm - pm) / pm, 1) AS change_pct, cm AS current_seconds, pm AS previous_seconds
  FROM d WHERE cm > 0 AND pm > 0 AND abs(round(100.0 * (cm - pm) / pm, 1)) > 10)
SELECT * FROM dt
),
r3 AS (
WITH lat AS (SELECT funnel_id, max(date) AS d FROM funnel_runs GROUP BY funnel_id),
day AS (SELECT r.project_id, r.funnel_id, r.step_order, max(r.count) AS c FROM funnel_runs r JOIN lat ON lat.funnel_id = r.funnel_id AND r.date = lat.d GROUP BY ALL),
g AS (SELECT *, lag(c) OVER (PARTITION BY funnel_id ORDER BY step_order) AS prev,
        max(CASE WHEN step_order = 0 THEN c END) OVER (PARTITION BY funnel_id) AS first,
        count(*) OVER (PARTITION BY funnel_id) AS n,
        arg_max(c, step_order) OVER (PARTITION BY funnel_id) AS last FROM day),
ok AS (SELECT * FROM g WHERE n >= 2 AND first > 0),
fb AS (
  SELECT project_id, funnel_id, CAST(step_order AS INTEGER) AS step_order, 'step_drop' AS code,
    CASE WHEN 100.0 * (prev - c) / first > 30 THEN 'warning' ELSE 'info' END AS severity, round(100.0 * (prev - c) / first, 1) AS value
  FROM ok WHERE prev IS NOT NULL AND 100.0 * (prev - c) / first > 20
  UNION ALL
  SELECT project_id, funnel_id, NULL, 'overall_low', 'critical', round(100.0 * last / first, 1) FROM ok WHERE step_order = 0 AND 100.0 * last / first < 10
  UNION ALL
  SELECT project_id, funnel_id, NULL, 'overall_strong', 'info', round(100.0 * last / first, 1) FROM ok WHERE step_order = 0 AND 100.0 * last / first > 50)
SELECT * FROM fb
),
r4 AS (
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
),
r5 AS (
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
c AS (SELECT project_id, event_name, count(*) AS n FROM ev WHERE date BETWEEN DATE '2024-05-31' AND DATE '2024-06-30' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY n DESC, event_name COLLATE "C") AS rk FROM c),
te AS (SELECT project_id, 'info' AS severity, arg_min(event_name, rk) AS top_event, CAST(arg_min(n, rk) AS BIGINT) AS top_count,
  list(event_name ORDER BY rk) AS top_events, CAST(sum(n) AS BIGINT) AS top5_total,
  round(100.0 * arg_min(n, rk) / sum(n), 1) AS share_pct FROM r WHERE rk <= 5 GROUP BY project_id)
SELECT * FROM te
),
r6 AS (
WITH dbk AS (
WITH a AS (SELECT DISTINCT project_id, user_id, user_agent FROM event_log
  WHERE CAST(timezone('UTC', timestamp) AS DATE) BETWEEN DATE '2024-05-31' AND DATE '2024-06-30' AND user_agent <> ''),
d AS (SELECT project_id, user_id, 'browser' AS dimension, CASE WHEN contains(lower(user_agent),'firefox') AND NOT contains(lower(user_agent),'seamonkey') THEN 'Firefox'
  WHEN contains(lower(user_agent),'opr') OR contains(lower(user_agent),'opera') THEN 'Opera'
  WHEN contains(lower(user_agent),'edge') OR contains(lower(user_agent),'edg/') THEN 'Edge'
  WHEN contains(lower(user_agent),'chrome') AND NOT contains(lower(user_agent),'chromium') THEN 'Chrome'
  WHEN contains(lower(user_agent),'safari') AND NOT contains(lower(user_agent),'chrome') THEN 'Safari'
  WHEN contains(lower(user_agent),'chromium') THEN 'Chromium' ELSE 'Other' END AS name FROM a
  UNION ALL SELECT project_id, user_id, 'os', CASE WHEN contains(lower(user_agent),'iphone') OR contains(lower(user_agent),'ipad') THEN 'iOS'
  WHEN contains(lower(user_agent),'windows') THEN 'Windows'
  WHEN contains(lower(user_agent),'mac os') OR contains(lower(user_agent),'macintosh') THEN 'macOS'
  WHEN contains(lower(user_agent),'linux') AND NOT contains(lower(user_agent),'android') THEN 'Linux'
  WHEN contains(lower(user_agent),'android') THEN 'Android'
  WHEN contains(lower(user_agent),'ios') THEN 'iOS'
  WHEN contains(lower(user_agent),'cros') THEN 'Chrome OS' ELSE 'Other' END FROM a
  UNION ALL SELECT project_id, user_id, 'device_type', CASE WHEN (contains(lower(user_agent),'mobile') OR contains(lower(user_agent),'iphone') OR contains(lower(user_agent),'android')) THEN
    CASE WHEN contains(lower(user_agent),'tablet') OR contains(lower(user_agent),'ipad') THEN 'Tablet' ELSE 'Mobile' END
  WHEN contains(lower(user_agent),'tablet') OR contains(lower(user_agent),'ipad') THEN 'Tablet' ELSE 'Desktop' END FROM a)
SELECT project_id, dimension, name, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM d GROUP BY ALL
),
pl AS (SELECT project_id, dimension, 'info' AS severity, arg_min(name, (-users, name)) AS name, CAST(arg_min(users, (-users, name)) AS BIGINT) AS users,
  round(100.0 * arg_min(users, (-users, name)) / sum(users), 1) AS share_pct
  FROM dbk WHERE dimension IN ('device_type', 'browser') GROUP BY ALL)
SELECT * FROM pl
),
r7 AS (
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
),
r8 AS (
WITH ret AS (
WITH ud AS (SELECT DISTINCT project_id, user_id, CAST(timezone('UTC', timestamp) AS DATE) AS date FROM event_log),
c AS (SELECT u.*, p.period, u.date + p.period AS target FROM ud u, (VALUES (1), (7), (30)) p(period)
      WHERE u.date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30')
SELECT c.project_id, c.date AS cohort_date, CAST(c.period AS INTEGER) AS period,
  CAST(count(l.user_id) FILTER (WHERE c.target <= DATE '2024-06-30') AS BIGINT) AS retained_users,
  CAST(count(*) AS BIGINT) AS total_users,
  round(count(l.user_id) FILTER (WHERE c.target <= DATE '2024-06-30') / count(*), 4) AS rate
FROM c LEFT JOIN ud l ON l.project_id = c.project_id AND l.user_id = c.user_id AND l.date = c.target
GROUP BY ALL
),
lr0 AS (SELECT * FROM ret QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY cohort_date DESC, period) <= 5),
lr1 AS (SELECT project_id, avg(rate) FILTER (WHERE period = 1) AS a FROM lr0 GROUP BY project_id),
lr AS (SELECT project_id, 'warning' AS severity, round(100 * a, 1) AS retention_pct FROM lr1
  WHERE a < 0.1 AND project_id IN (SELECT project_id FROM event_log WHERE CAST(timezone('UTC', timestamp) AS DATE) >= DATE '2024-05-31'))
SELECT * FROM lr
),
r9 AS (
WITH rec AS (SELECT project_id, properties FROM event_log WHERE CAST(timezone('UTC', timestamp) AS DATE) >= DATE '2024-05-31'),
k AS (SELECT project_id, bool_or(json_valid(properties) AND json_type(properties) = 'OBJECT' AND json_type(properties, '$."$session_id"') IS NOT NULL) AS has FROM rec GROUP BY project_id),
ins AS (SELECT project_id, 'no_sessions' AS code, 'info' AS severity FROM k WHERE NOT has
  UNION ALL SELECT project_id, 'no_mappings', 'info' FROM k WHERE project_id NOT IN (SELECT project_id FROM event_mappings))
SELECT * FROM ins
),
feed AS (
SELECT project_id, 'trend' AS type, severity, 'volume_trend_insights:' || metric AS code, 0 AS rule, CAST(NULL AS DOUBLE) AS k0, CAST(metric AS VARCHAR) AS k1, CAST(NULL AS DOUBLE) AS k2, CAST(NULL AS VARCHAR) AS k3, CAST(NULL AS DOUBLE) AS k4, CAST(NULL AS VARCHAR) AS k5 FROM r0
UNION ALL
SELECT project_id, 'trend' AS type, severity, 'bounce_trend_insights' AS code, 1 AS rule, CAST(NULL AS DOUBLE) AS k0, CAST(NULL AS VARCHAR) AS k1, CAST(NULL AS DOUBLE) AS k2, CAST(NULL AS VARCHAR) AS k3, CAST(NULL AS DOUBLE) AS k4, CAST(NULL AS VARCHAR) AS k5 FROM r1
UNION ALL
SELECT project_id, 'trend' AS type, severity, 'duration_trend_insights' AS code, 2 AS rule, CAST(NULL AS DOUBLE) AS k0, CAST(NULL AS VARCHAR) AS k1, CAST(NULL AS DOUBLE) AS k2, CAST(NULL AS VARCHAR) AS k3, CAST(NULL AS DOUBLE) AS k4, CAST(NULL AS VARCHAR) AS k5 FROM r2
UNION ALL
SELECT project_id, 'funnel_bottleneck' AS type, severity, 'funnel_bottleneck_insights:' || code AS code, 3 AS rule, CAST(funnel_id AS DOUBLE) AS k0, CAST(NULL AS VARCHAR) AS k1, CAST(NULL AS DOUBLE) AS k2, CAST(code AS VARCHAR) AS k3, CAST(step_order AS DOUBLE) AS k4, CAST(NULL AS VARCHAR) AS k5 FROM r3
UNION ALL
SELECT project_id, 'anomaly' AS type, severity, 'volume_spike_insights' AS code, 4 AS rule, CAST(NULL AS DOUBLE) AS k0, CAST(NULL AS VARCHAR) AS k1, CAST(NULL AS DOUBLE) AS k2, CAST(NULL AS VARCHAR) AS k3, CAST(NULL AS DOUBLE) AS k4, CAST(NULL AS VARCHAR) AS k5 FROM r4
UNION ALL
SELECT project_id, 'behavior' AS type, severity, 'top_event_insights' AS code, 5 AS rule, CAST(NULL AS DOUBLE) AS k0, CAST(NULL AS VARCHAR) AS k1, CAST(NULL AS DOUBLE) AS k2, CAST(NULL AS VARCHAR) AS k3, CAST(NULL AS DOUBLE) AS k4, CAST(NULL AS VARCHAR) AS k5 FROM r5
UNION ALL
SELECT project_id, 'behavior' AS type, severity, 'platform_insights:' || dimension AS code, 6 AS rule, CAST(NULL AS DOUBLE) AS k0, CAST(dimension AS VARCHAR) AS k1, CAST(NULL AS DOUBLE) AS k2, CAST(NULL AS VARCHAR) AS k3, CAST(NULL AS DOUBLE) AS k4, CAST(NULL AS VARCHAR) AS k5 FROM r6
UNION ALL
SELECT project_id, 'suggestion' AS type, severity, 'high_bounce_page_insights' AS code, 7 AS rule, CAST(NULL AS DOUBLE) AS k0, CAST(page AS VARCHAR) AS k1, CAST(NULL AS DOUBLE) AS k2, CAST(NULL AS VARCHAR) AS k3, CAST(NULL AS DOUBLE) AS k4, CAST(NULL AS VARCHAR) AS k5 FROM r7
UNION ALL
SELECT project_id, 'suggestion' AS type, severity, 'low_retention_insights' AS code, 8 AS rule, CAST(NULL AS DOUBLE) AS k0, CAST(NULL AS VARCHAR) AS k1, CAST(NULL AS DOUBLE) AS k2, CAST(NULL AS VARCHAR) AS k3, CAST(NULL AS DOUBLE) AS k4, CAST(NULL AS VARCHAR) AS k5 FROM r8
UNION ALL
SELECT project_id, 'suggestion' AS type, severity, 'instrumentation_insights:' || code AS code, 9 AS rule, CAST(NULL AS DOUBLE) AS k0, CAST(code AS VARCHAR) AS k1, CAST(NULL AS DOUBLE) AS k2, CAST(NULL AS VARCHAR) AS k3, CAST(NULL AS DOUBLE) AS k4, CAST(NULL AS VARCHAR) AS k5 FROM r9
)
SELECT project_id, CAST(row_number() OVER (PARTITION BY project_id ORDER BY
  CASE severity WHEN 'critical' THEN 0 WHEN 'warning' THEN 1 WHEN 'info' THEN 2 ELSE 9 END, rule,
  k0 NULLS FIRST, k1 COLLATE "C" NULLS FIRST, k2 NULLS FIRST, k3 COLLATE "C" NULLS FIRST, k4 NULLS FIRST, k5 COLLATE "C" NULLS FIRST) AS INTEGER) AS rank,
  type, severity, code
FROM feed
