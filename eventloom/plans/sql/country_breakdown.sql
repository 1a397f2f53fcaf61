-- Users and events per country from the language tag, 2024-05-31..2024-06-30.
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
, names(tag, country) AS (VALUES ('en','United States'),('en-US','United States'),('en-GB','United Kingdom'),('en-AU','Australia'),('en-CA','Canada'),('fr-CA','Canada'),('en-IN','India'),('hi','India'),('es','Spain'),('es-MX','Mexico'),('es-AR','Argentina'),('fr','France'),('fr-BE','Belgium'),('de','Germany'),('de-AT','Austria'),('de-CH','Switzerland'),('pt','Portugal'),('pt-BR','Brazil'),('ru','Russia'),('zh','China'),('zh-CN','China'),('ja','Japan'),('ko','South Korea'),('ar','Saudi Arabia'),('it','Italy'),('nl','Netherlands'),('pl','Poland'),('tr','Turkey'),('sv','Sweden'),('da','Denmark'),('fi','Finland'),('no','Norway'),('cs','Czech Republic'),('ro','Romania'),('hu','Hungary'),('th','Thailand'),('vi','Vietnam'),('he','Israel'),('id','Indonesia'),('ms','Malaysia'),('bn','Bangladesh'),('uk','Ukraine'),('el','Greece')),
t AS (SELECT ev.project_id, ev.user_id, ev.language AS lang, coalesce(n.country, split_part(ev.language, '-', 1)) AS country
  FROM ev LEFT JOIN names n ON n.tag = ev.language
  WHERE ev.date BETWEEN DATE '2024-05-31' AND DATE '2024-06-30' AND ev.language <> ''),
c AS (SELECT project_id, country, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events FROM t GROUP BY ALL),
l AS (SELECT project_id, country, lang, count(DISTINCT user_id) AS u FROM t GROUP BY ALL),
b AS (SELECT project_id, country, lang FROM l QUALIFY row_number() OVER (PARTITION BY project_id, country ORDER BY u DESC, lang COLLATE "C") = 1)
SELECT c.project_id, c.country, c.users, c.events, b.lang FROM c JOIN b USING (project_id, country)
