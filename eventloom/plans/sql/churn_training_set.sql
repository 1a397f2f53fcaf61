-- One training row per labelled user with observation-window features.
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
f AS (SELECT project_id, user_id, min(timestamp) AS first_ts, min(timestamp) + INTERVAL 30 DAY AS obs_end FROM ev GROUP BY ALL),
lab0 AS (SELECT f.project_id, f.user_id, f.first_ts, f.obs_end,
    count(*) FILTER (WHERE e.timestamp <= f.obs_end) AS obs_events,
    count(*) FILTER (WHERE e.timestamp > f.obs_end AND e.timestamp <= f.obs_end + INTERVAL 30 DAY) AS later
  FROM f JOIN ev e USING (project_id, user_id) GROUP BY ALL),
lab AS (SELECT project_id, user_id, first_ts, obs_end, CAST(obs_events AS BIGINT) AS obs_events,
    CAST(CASE WHEN later = 0 THEN 1 ELSE 0 END AS INTEGER) AS churned,
    obs_end + INTERVAL 30 DAY <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00' AS label_mature
  FROM lab0 WHERE obs_events >= 3),
ins AS (SELECT e.*, l.obs_end FROM ev e JOIN lab l USING (project_id, user_id) WHERE e.timestamp <= l.obs_end),
a AS (SELECT project_id, user_id, obs_end, count(*) AS n, count(DISTINCT event_name) AS uet, count(DISTINCT date) AS da,
    count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS sc, min(timestamp) AS f, max(timestamp) AS l,
    count(*) FILTER (WHERE contains(lower(event_name), 'pageview')) AS pv,
    count(*) FILTER (WHERE contains(lower(event_name), 'purchase') OR contains(lower(event_name), 'buy') OR contains(lower(event_name), 'order') OR contains(lower(event_name), 'success')) AS pc,
    arg_min(user_agent, (timestamp, event_id)) AS fa,
    count(*) FILTER (WHERE hour(timezone('UTC', timestamp)) < 6) AS night,
    count(*) FILTER (WHERE isodow(timezone('UTC', timestamp)) >= 6) AS wkend,
    stddev_samp(hour(timezone('UTC', timestamp))) AS hstd
  FROM ins GROUP BY ALL),
ss AS (SELECT project_id, user_id, session_id, min(timestamp) AS st FROM ins WHERE session_id <> '' GROUP BY ALL),
sg AS (SELECT project_id, user_id, (epoch_us(st) - epoch_us(lag(st) OVER (PARTITION BY project_id, user_id ORDER BY st, session_id))) / 3.6e9 AS g FROM ss),
sgs AS (SELECT project_id, user_id, stddev_samp(g) AS gstd FROM sg GROUP BY ALL),
rg AS (SELECT project_id, user_id, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY project_id, user_id ORDER BY timestamp, event_id)) AS gap FROM ev),
ret AS (SELECT project_id, user_id, coalesce(max(gap) >= 30 * 86400000000, false) AS has_returned FROM rg GROUP BY ALL),
ts AS (SELECT a.project_id, a.user_id, l.churned, l.label_mature, CAST(a.n AS BIGINT) AS total_events,
    CAST(a.uet AS BIGINT) AS unique_event_types, CAST(a.da AS BIGINT) AS days_active, CAST(a.sc AS BIGINT) AS session_count,
    round(a.n / (floor((epoch_us(a.l) - epoch_us(a.f)) / 86400000000) + 1), 4) AS event_density,
    round((epoch_us(a.obs_end) - epoch_us(a.l)) / 3.6e9, 1) AS hours_since_last_event,
    round(a.pv / a.n, 4) AS pageview_ratio, CAST(a.pc AS BIGINT) AS purchase_count,
    (contains(lower(fa), 'bot') OR contains(lower(fa), 'crawl') OR contains(lower(fa), 'spider') OR contains(lower(fa), 'scrape') OR contains(lower(fa), 'curl') OR contains(lower(fa), 'wget') OR contains(lower(fa), 'python-requests') OR contains(lower(fa), 'go-http')) AS is_bot, a.night / a.n AS night_ratio, a.wkend / a.n AS weekend_ratio,
    coalesce(a.hstd, 0.0) AS hour_std,
    coalesce(CASE WHEN isnan(sgs.gstd) THEN 0.0 ELSE sgs.gstd END, 0.0) AS session_gap_std_hours,
    a.n / greatest(a.sc, 1) AS events_per_session, coalesce(ret.has_returned, false) AS has_returned
  FROM a JOIN lab l USING (project_id, user_id) LEFT JOIN sgs USING (project_id, user_id) LEFT JOIN ret USING (project_id, user_id))
SELECT * FROM ts
