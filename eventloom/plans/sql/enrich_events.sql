-- Agent, page and locale fields of every event.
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
, x AS (SELECT *, CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) ELSE url END AS path,
  regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1) AS host FROM ev),
y AS (SELECT *, split_part(regexp_replace(split_part(path, '?', 1), '^/+|/+$', '', 'g'), '/', 1) AS seg FROM x)
SELECT event_id, project_id, CASE WHEN contains(lower(user_agent),'firefox') AND NOT contains(lower(user_agent),'seamonkey') THEN 'Firefox'
  WHEN contains(lower(user_agent),'opr') OR contains(lower(user_agent),'opera') THEN 'Opera'
  WHEN contains(lower(user_agent),'edge') OR contains(lower(user_agent),'edg/') THEN 'Edge'
  WHEN contains(lower(user_agent),'chrome') AND NOT contains(lower(user_agent),'chromium') THEN 'Chrome'
  WHEN contains(lower(user_agent),'safari') AND NOT contains(lower(user_agent),'chrome') THEN 'Safari'
  WHEN contains(lower(user_agent),'chromium') THEN 'Chromium' ELSE 'Other' END AS browser, CASE WHEN contains(lower(user_agent),'iphone') OR contains(lower(user_agent),'ipad') THEN 'iOS'
  WHEN contains(lower(user_agent),'windows') THEN 'Windows'
  WHEN contains(lower(user_agent),'mac os') OR contains(lower(user_agent),'macintosh') THEN 'macOS'
  WHEN contains(lower(user_agent),'linux') AND NOT contains(lower(user_agent),'android') THEN 'Linux'
  WHEN contains(lower(user_agent),'android') THEN 'Android'
  WHEN contains(lower(user_agent),'ios') THEN 'iOS'
  WHEN contains(lower(user_agent),'cros') THEN 'Chrome OS' ELSE 'Other' END AS os, CASE WHEN (contains(lower(user_agent),'mobile') OR contains(lower(user_agent),'iphone') OR contains(lower(user_agent),'android')) THEN
    CASE WHEN contains(lower(user_agent),'tablet') OR contains(lower(user_agent),'ipad') THEN 'Tablet' ELSE 'Mobile' END
  WHEN contains(lower(user_agent),'tablet') OR contains(lower(user_agent),'ipad') THEN 'Tablet' ELSE 'Desktop' END AS device_type, (contains(lower(user_agent),'bot') OR contains(lower(user_agent),'crawl') OR contains(lower(user_agent),'spider') OR contains(lower(user_agent),'scrape') OR contains(lower(user_agent),'curl') OR contains(lower(user_agent),'wget') OR contains(lower(user_agent),'python-requests') OR contains(lower(user_agent),'go-http')) AS is_bot,
  CASE WHEN url = '' THEN 'other' WHEN seg = '' THEN 'home' ELSE seg END AS page_type,
  CASE WHEN language = '' THEN 'UNKNOWN' WHEN contains(language, '-') THEN split_part(language, '-', 2) ELSE upper(language) END AS country_code,
  CASE WHEN host <> '' THEN regexp_replace(host, '^www\.', '') ELSE url END AS domain
FROM y
