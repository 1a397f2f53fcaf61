-- Daily behaviour features per project, 2024-05-01..2024-06-30.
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
e AS (SELECT project_id, date, timestamp, session_id, event_name, lower(event_name) AS ln, epoch_us(timestamp) AS t
      FROM ev WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'),
g AS (SELECT project_id, date, t - lag(t) OVER (PARTITION BY project_id, date ORDER BY t) AS gap FROM e),
mg AS (SELECT project_id, date, coalesce(max(gap), 0) / 1e6 AS max_gap_seconds FROM g GROUP BY ALL),
d AS (SELECT project_id, date, count(*) AS event_count,
    count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS session_count,
    count(DISTINCT event_name) AS unique_events, count(DISTINCT hour(timezone('UTC', timestamp))) AS active_hours,
    count(*) FILTER (WHERE (contains(ln, 'click'))) AS click_count,
    count(*) FILTER (WHERE (contains(ln, 'login') OR contains(ln, 'sign_in'))) AS login_count,
    count(*) FILTER (WHERE (contains(ln, 'purchase') OR contains(ln, 'checkout') OR contains(ln, 'order') OR contains(ln, 'subscribe') OR contains(ln, 'upgrade'))) AS purchase_count,
    count(*) FILTER (WHERE (contains(ln, 'error') OR contains(ln, 'fail') OR contains(ln, 'exception') OR contains(ln, '500'))) AS error_count,
    min(t) AS first_t, max(t) AS last_t FROM e GROUP BY ALL),
d2 AS (SELECT d.project_id, d.date, event_count, session_count, unique_events, active_hours,
    CASE WHEN isodow(d.date) >= 6 THEN event_count ELSE 0 END AS weekend_events,
    click_count, login_count, purchase_count, error_count,
    CASE WHEN event_count > 1 THEN (last_t - first_t) / 1e6 / (event_count - 1) ELSE 0 END AS mean_gap_seconds,
    mg.max_gap_seconds, (epoch_us(CAST(d.date + 1 AS TIMESTAMP)) - last_t) / 3.6e9 AS hours_to_midnight,
    event_count / greatest(session_count, 1) AS events_per_session, error_count / event_count AS error_rate,
    isodow(d.date) - 1 AS weekday, CASE WHEN isodow(d.date) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM d JOIN mg USING (project_id, date)),
feat AS (SELECT project_id, date, CAST(event_count AS DOUBLE) AS event_count,
    CAST(session_count AS DOUBLE) AS session_count,
    CAST(unique_events AS DOUBLE) AS unique_events,
    CAST(active_hours AS DOUBLE) AS active_hours,
    CAST(weekend_events AS DOUBLE) AS weekend_events,
    CAST(click_count AS DOUBLE) AS click_count,
    CAST(login_count AS DOUBLE) AS login_count,
    CAST(purchase_count AS DOUBLE) AS purchase_count,
    CAST(error_count AS DOUBLE) AS error_count,
    CAST(mean_gap_seconds AS DOUBLE) AS mean_gap_seconds,
    CAST(max_gap_seconds AS DOUBLE) AS max_gap_seconds,
    CAST(hours_to_midnight AS DOUBLE) AS hours_to_midnight,
    CAST(events_per_session AS DOUBLE) AS events_per_session,
    CAST(error_rate AS DOUBLE) AS error_rate,
    CAST(weekday AS DOUBLE) AS weekday,
    CAST(is_weekend AS DOUBLE) AS is_weekend,
    CAST(coalesce(avg(event_count) OVER (PARTITION BY project_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS prev3_event_count,
    CAST(coalesce(avg(session_count) OVER (PARTITION BY project_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS prev3_session_count,
    CAST(coalesce(avg(click_count) OVER (PARTITION BY project_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS prev3_click_count,
    CAST(coalesce(avg(purchase_count) OVER (PARTITION BY project_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS prev3_purchase_count,
    CAST(coalesce(avg(error_count) OVER (PARTITION BY project_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS prev3_error_count
  FROM d2)
SELECT * FROM feat
