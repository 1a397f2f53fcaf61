-- Distinct users per browser, OS and device type, 2024-05-31..2024-06-30.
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
