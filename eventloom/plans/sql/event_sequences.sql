-- Per-user token sequences with session markers.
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
fv AS (SELECT project_id, event_name AS event, device, browser,
    CASE WHEN language = '' THEN 'UNKNOWN' WHEN contains(language, '-') THEN split_part(language, '-', 2) ELSE upper(language) END AS country,
    CASE WHEN url = '' THEN 'other' ELSE coalesce(nullif(split_part(regexp_replace(split_part(
      CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) ELSE url END,
      '?', 1), '^/+|/+$', '', 'g'), '/', 1), ''), 'home') END AS page_type FROM ev),
vals AS (SELECT DISTINCT project_id, 'event' AS field, event AS value FROM fv UNION SELECT DISTINCT project_id, 'device', device FROM fv
  UNION SELECT DISTINCT project_id, 'browser', browser FROM fv UNION SELECT DISTINCT project_id, 'country', country FROM fv
  UNION SELECT DISTINCT project_id, 'page_type', page_type FROM fv),
vb AS (SELECT project_id, field, value, CAST(row_number() OVER (PARTITION BY project_id, field ORDER BY value COLLATE "C") AS INTEGER) AS id FROM vals WHERE value <> ''),
nn AS (SELECT project_id, max(id) AS n FROM vb WHERE field = 'event' GROUP BY 1),
vocab AS (SELECT * FROM vb UNION ALL SELECT project_id, 'event', m.v, CAST(n + m.k AS INTEGER) FROM nn, (VALUES ('[MASK]', 1), ('[START]', 2), ('[END]', 3)) m(v, k)),
o AS (SELECT ev.*, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS gap,
    lag(session_id) OVER w AS prev_sid, row_number() OVER w AS n_i
  FROM ev WINDOW w AS (PARTITION BY project_id, user_id ORDER BY timestamp, event_id)),
o2 AS (SELECT *, gap IS NULL OR session_id <> prev_sid OR gap > 1800 AS st FROM o),
o3 AS (SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY project_id, user_id ORDER BY timestamp, event_id ROWS UNBOUNDED PRECEDING) AS s_i,
    CASE WHEN language = '' THEN 'UNKNOWN' WHEN contains(language, '-') THEN split_part(language, '-', 2) ELSE upper(language) END AS country,
    CASE WHEN url = '' THEN 'other' ELSE coalesce(nullif(split_part(regexp_replace(split_part(
      CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) ELSE url END,
      '?', 1), '^/+|/+$', '', 'g'), '/', 1), ''), 'home') END AS page_type FROM o2),
mk AS (SELECT project_id, max(id) FILTER (WHERE value = '[START]') AS sid, max(id) FILTER (WHERE value = '[END]') AS eid FROM vocab WHERE field = 'event' GROUP BY 1),
t AS (SELECT o3.project_id, o3.user_id, o3.n_i + 2 * o3.s_i AS pos, o3.st, coalesce(o3.gap, 0.0) AS g, mk.sid, mk.eid,
    {'event': CAST(coalesce(ve.id, 0) AS INTEGER), 'hour': CAST(hour(timezone('UTC', o3.timestamp)) AS INTEGER),
     'weekday': CAST(isodow(timezone('UTC', o3.timestamp)) - 1 AS INTEGER), 'device': CAST(coalesce(vd.id, 0) AS INTEGER),
     'browser': CAST(coalesce(vbr.id, 0) AS INTEGER), 'country': CAST(coalesce(vc.id, 0) AS INTEGER),
     'page_type': CAST(coalesce(vp.id, 0) AS INTEGER),
     'time_gap_seconds': CASE WHEN o3.st THEN 0.0 ELSE coalesce(o3.gap, 0.0) END} AS token
  FROM o3 JOIN mk USING (project_id)
  LEFT JOIN vocab ve ON ve.project_id = o3.project_id AND ve.field = 'event' AND ve.value = o3.event_name
  LEFT JOIN vocab vd ON vd.project_id = o3.project_id AND vd.field = 'device' AND vd.value = o3.device
  LEFT JOIN vocab vbr ON vbr.project_id = o3.project_id AND vbr.field = 'browser' AND vbr.value = o3.browser
  LEFT JOIN vocab vc ON vc.project_id = o3.project_id AND vc.field = 'country' AND vc.value = o3.country
  LEFT JOIN vocab vp ON vp.project_id = o3.project_id AND vp.field = 'page_type' AND vp.value = o3.page_type),
len AS (SELECT project_id, user_id, max(pos) + 2 AS length, any_value(sid) AS sid, any_value(eid) AS eid FROM t GROUP BY ALL),
tok AS (
  SELECT project_id, user_id, pos, token FROM t
  UNION ALL SELECT project_id, user_id, pos - 2, {'event': CAST(eid AS INTEGER), 'hour': 0, 'weekday': 0, 'device': 0, 'browser': 0, 'country': 0, 'page_type': 0, 'time_gap_seconds': g} FROM t WHERE st
  UNION ALL SELECT project_id, user_id, pos - 1, {'event': CAST(sid AS INTEGER), 'hour': 0, 'weekday': 0, 'device': 0, 'browser': 0, 'country': 0, 'page_type': 0, 'time_gap_seconds': 0.0} FROM t WHERE st
  UNION ALL SELECT project_id, user_id, 0, {'event': CAST(sid AS INTEGER), 'hour': 0, 'weekday': 0, 'device': 0, 'browser': 0, 'country': 0, 'page_type': 0, 'time_gap_seconds': 0.0} FROM len
  UNION ALL SELECT project_id, user_id, length - 1, {'event': CAST(eid AS INTEGER), 'hour': 0, 'weekday': 0, 'device': 0, 'browser': 0, 'country': 0, 'page_type': 0, 'time_gap_seconds': 0.0} FROM len)
SELECT project_id, user_id, CAST(count(*) AS INTEGER) AS length, list(token ORDER BY pos) AS tokens FROM tok GROUP BY ALL
