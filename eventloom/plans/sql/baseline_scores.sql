-- Closed-form churn and conversion baseline per user.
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
uf AS (SELECT project_id, user_id, CAST(count(*) AS BIGINT) AS total_events,
    CAST(count(DISTINCT event_name) AS BIGINT) AS unique_event_types, CAST(count(DISTINCT date) AS BIGINT) AS days_active,
    CAST(count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS BIGINT) AS session_count,
    min(timestamp) AS first_seen,
    round(count(*) / (floor((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 86400000000) + 1), 4) AS event_density,
    round((epoch_us(TIMESTAMPTZ '2024-06-30 23:59:59.999999+00') - epoch_us(max(timestamp))) / 3.6e9, 1) AS hours_since_last_event,
    round(count(*) FILTER (WHERE contains(lower(event_name), 'pageview')) / count(*), 4) AS pageview_ratio,
    CAST(count(*) FILTER (WHERE contains(lower(event_name), 'purchase') OR contains(lower(event_name), 'buy') OR contains(lower(event_name), 'order')) AS BIGINT) AS purchase_count
  FROM ev GROUP BY ALL),
ufx AS (SELECT *, CAST(CASE WHEN purchase_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_purchaser FROM uf)
SELECT project_id, user_id,
  CASE WHEN total_events = 0 THEN 1.0 ELSE least(1.0, (hours_since_last_event / 336) * (5.0 / total_events)) END AS churn_probability,
  CAST(CASE WHEN hours_since_last_event > 336 AND total_events < 5 THEN 1 ELSE 0 END AS INTEGER) AS churn_prediction,
  CAST(CASE WHEN purchase_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS converted
FROM ufx
