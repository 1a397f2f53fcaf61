-- Per-project vocabularies for sequence models.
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
vocab AS (SELECT * FROM vb UNION ALL SELECT project_id, 'event', m.v, CAST(n + m.k AS INTEGER) FROM nn, (VALUES ('[MASK]', 1), ('[START]', 2), ('[END]', 3)) m(v, k))
SELECT * FROM vocab
