-- Five visible features with largest |z| per scored day.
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
  FROM d2),
zs AS (SELECT project_id, date, event_count AS a_event_count, avg(event_count) OVER p AS m_event_count, (event_count - avg(event_count) OVER p) / CASE WHEN stddev_pop(event_count) OVER p = 0 THEN 1 ELSE stddev_pop(event_count) OVER p END AS z_event_count,
    session_count AS a_session_count, avg(session_count) OVER p AS m_session_count, (session_count - avg(session_count) OVER p) / CASE WHEN stddev_pop(session_count) OVER p = 0 THEN 1 ELSE stddev_pop(session_count) OVER p END AS z_session_count,
    unique_events AS a_unique_events, avg(unique_events) OVER p AS m_unique_events, (unique_events - avg(unique_events) OVER p) / CASE WHEN stddev_pop(unique_events) OVER p = 0 THEN 1 ELSE stddev_pop(unique_events) OVER p END AS z_unique_events,
    active_hours AS a_active_hours, avg(active_hours) OVER p AS m_active_hours, (active_hours - avg(active_hours) OVER p) / CASE WHEN stddev_pop(active_hours) OVER p = 0 THEN 1 ELSE stddev_pop(active_hours) OVER p END AS z_active_hours,
    weekend_events AS a_weekend_events, avg(weekend_events) OVER p AS m_weekend_events, (weekend_events - avg(weekend_events) OVER p) / CASE WHEN stddev_pop(weekend_events) OVER p = 0 THEN 1 ELSE stddev_pop(weekend_events) OVER p END AS z_weekend_events,
    click_count AS a_click_count, avg(click_count) OVER p AS m_click_count, (click_count - avg(click_count) OVER p) / CASE WHEN stddev_pop(click_count) OVER p = 0 THEN 1 ELSE stddev_pop(click_count) OVER p END AS z_click_count,
    login_count AS a_login_count, avg(login_count) OVER p AS m_login_count, (login_count - avg(login_count) OVER p) / CASE WHEN stddev_pop(login_count) OVER p = 0 THEN 1 ELSE stddev_pop(login_count) OVER p END AS z_login_count,
    purchase_count AS a_purchase_count, avg(purchase_count) OVER p AS m_purchase_count, (purchase_count - avg(purchase_count) OVER p) / CASE WHEN stddev_pop(purchase_count) OVER p = 0 THEN 1 ELSE stddev_pop(purchase_count) OVER p END AS z_purchase_count,
    error_count AS a_error_count, avg(error_count) OVER p AS m_error_count, (error_count - avg(error_count) OVER p) / CASE WHEN stddev_pop(error_count) OVER p = 0 THEN 1 ELSE stddev_pop(error_count) OVER p END AS z_error_count,
    mean_gap_seconds AS a_mean_gap_seconds, avg(mean_gap_seconds) OVER p AS m_mean_gap_seconds, (mean_gap_seconds - avg(mean_gap_seconds) OVER p) / CASE WHEN stddev_pop(mean_gap_seconds) OVER p = 0 THEN 1 ELSE stddev_pop(mean_gap_seconds) OVER p END AS z_mean_gap_seconds,
    max_gap_seconds AS a_max_gap_seconds, avg(max_gap_seconds) OVER p AS m_max_gap_seconds, (max_gap_seconds - avg(max_gap_seconds) OVER p) / CASE WHEN stddev_pop(max_gap_seconds) OVER p = 0 THEN 1 ELSE stddev_pop(max_gap_seconds) OVER p END AS z_max_gap_seconds,
    hours_to_midnight AS a_hours_to_midnight, avg(hours_to_midnight) OVER p AS m_hours_to_midnight, (hours_to_midnight - avg(hours_to_midnight) OVER p) / CASE WHEN stddev_pop(hours_to_midnight) OVER p = 0 THEN 1 ELSE stddev_pop(hours_to_midnight) OVER p END AS z_hours_to_midnight,
    events_per_session AS a_events_per_session, avg(events_per_session) OVER p AS m_events_per_session, (events_per_session - avg(events_per_session) OVER p) / CASE WHEN stddev_pop(events_per_session) OVER p = 0 THEN 1 ELSE stddev_pop(events_per_session) OVER p END AS z_events_per_session,
    error_rate AS a_error_rate, avg(error_rate) OVER p AS m_error_rate, (error_rate - avg(error_rate) OVER p) / CASE WHEN stddev_pop(error_rate) OVER p = 0 THEN 1 ELSE stddev_pop(error_rate) OVER p END AS z_error_rate,
    weekday AS a_weekday, avg(weekday) OVER p AS m_weekday, (weekday - avg(weekday) OVER p) / CASE WHEN stddev_pop(weekday) OVER p = 0 THEN 1 ELSE stddev_pop(weekday) OVER p END AS z_weekday,
    is_weekend AS a_is_weekend, avg(is_weekend) OVER p AS m_is_weekend, (is_weekend - avg(is_weekend) OVER p) / CASE WHEN stddev_pop(is_weekend) OVER p = 0 THEN 1 ELSE stddev_pop(is_weekend) OVER p END AS z_is_weekend,
    prev3_event_count AS a_prev3_event_count, avg(prev3_event_count) OVER p AS m_prev3_event_count, (prev3_event_count - avg(prev3_event_count) OVER p) / CASE WHEN stddev_pop(prev3_event_count) OVER p = 0 THEN 1 ELSE stddev_pop(prev3_event_count) OVER p END AS z_prev3_event_count,
    prev3_session_count AS a_prev3_session_count, avg(prev3_session_count) OVER p AS m_prev3_session_count, (prev3_session_count - avg(prev3_session_count) OVER p) / CASE WHEN stddev_pop(prev3_session_count) OVER p = 0 THEN 1 ELSE stddev_pop(prev3_session_count) OVER p END AS z_prev3_session_count,
    prev3_click_count AS a_prev3_click_count, avg(prev3_click_count) OVER p AS m_prev3_click_count, (prev3_click_count - avg(prev3_click_count) OVER p) / CASE WHEN stddev_pop(prev3_click_count) OVER p = 0 THEN 1 ELSE stddev_pop(prev3_click_count) OVER p END AS z_prev3_click_count,
    prev3_purchase_count AS a_prev3_purchase_count, avg(prev3_purchase_count) OVER p AS m_prev3_purchase_count, (prev3_purchase_count - avg(prev3_purchase_count) OVER p) / CASE WHEN stddev_pop(prev3_purchase_count) OVER p = 0 THEN 1 ELSE stddev_pop(prev3_purchase_count) OVER p END AS z_prev3_purchase_count,
    prev3_error_count AS a_prev3_error_count, avg(prev3_error_count) OVER p AS m_prev3_error_count, (prev3_error_count - avg(prev3_error_count) OVER p) / CASE WHEN stddev_pop(prev3_error_count) OVER p = 0 THEN 1 ELSE stddev_pop(prev3_error_count) OVER p END AS z_prev3_error_count
  FROM feat WINDOW p AS (PARTITION BY project_id)),
long AS (SELECT project_id, date, 'event_count' AS feature, a_event_count AS actual, m_event_count AS expected, abs(z_event_count) AS error FROM zs
  UNION ALL SELECT project_id, date, 'session_count' AS feature, a_session_count AS actual, m_session_count AS expected, abs(z_session_count) AS error FROM zs
  UNION ALL SELECT project_id, date, 'unique_events' AS feature, a_unique_events AS actual, m_unique_events AS expected, abs(z_unique_events) AS error FROM zs
  UNION ALL SELECT project_id, date, 'active_hours' AS feature, a_active_hours AS actual, m_active_hours AS expected, abs(z_active_hours) AS error FROM zs
  UNION ALL SELECT project_id, date, 'weekend_events' AS feature, a_weekend_events AS actual, m_weekend_events AS expected, abs(z_weekend_events) AS error FROM zs
  UNION ALL SELECT project_id, date, 'click_count' AS feature, a_click_count AS actual, m_click_count AS expected, abs(z_click_count) AS error FROM zs
  UNION ALL SELECT project_id, date, 'login_count' AS feature, a_login_count AS actual, m_login_count AS expected, abs(z_login_count) AS error FROM zs
  UNION ALL SELECT project_id, date, 'purchase_count' AS feature, a_purchase_count AS actual, m_purchase_count AS expected, abs(z_purchase_count) AS error FROM zs
  UNION ALL SELECT project_id, date, 'error_count' AS feature, a_error_count AS actual, m_error_count AS expected, abs(z_error_count) AS error FROM zs
  UNION ALL SELECT project_id, date, 'mean_gap_seconds' AS feature, a_mean_gap_seconds AS actual, m_mean_gap_seconds AS expected, abs(z_mean_gap_seconds) AS error FROM zs
  UNION ALL SELECT project_id, date, 'max_gap_seconds' AS feature, a_max_gap_seconds AS actual, m_max_gap_seconds AS expected, abs(z_max_gap_seconds) AS error FROM zs
  UNION ALL SELECT project_id, date, 'hours_to_midnight' AS feature, a_hours_to_midnight AS actual, m_hours_to_midnight AS expected, abs(z_hours_to_midnight) AS error FROM zs
  UNION ALL SELECT project_id, date, 'events_per_session' AS feature, a_events_per_session AS actual, m_events_per_session AS expected, abs(z_events_per_session) AS error FROM zs
  UNION ALL SELECT project_id, date, 'error_rate' AS feature, a_error_rate AS actual, m_error_rate AS expected, abs(z_error_rate) AS error FROM zs
  UNION ALL SELECT project_id, date, 'weekday' AS feature, a_weekday AS actual, m_weekday AS expected, abs(z_weekday) AS error FROM zs
  UNION ALL SELECT project_id, date, 'is_weekend' AS feature, a_is_weekend AS actual, m_is_weekend AS expected, abs(z_is_weekend) AS error FROM zs
  UNION ALL SELECT project_id, date, 'prev3_event_count' AS feature, a_prev3_event_count AS actual, m_prev3_event_count AS expected, abs(z_prev3_event_count) AS error FROM zs
  UNION ALL SELECT project_id, date, 'prev3_session_count' AS feature, a_prev3_session_count AS actual, m_prev3_session_count AS expected, abs(z_prev3_session_count) AS error FROM zs
  UNION ALL SELECT project_id, date, 'prev3_click_count' AS feature, a_prev3_click_count AS actual, m_prev3_click_count AS expected, abs(z_prev3_click_count) AS error FROM zs
  UNION ALL SELECT project_id, date, 'prev3_purchase_count' AS feature, a_prev3_purchase_count AS actual, m_prev3_purchase_count AS expected, abs(z_prev3_purchase_count) AS error FROM zs
  UNION ALL SELECT project_id, date, 'prev3_error_count' AS feature, a_prev3_error_count AS actual, m_prev3_error_count AS expected, abs(z_prev3_error_count) AS error FROM zs),
vis AS (SELECT * FROM long WHERE feature NOT IN ('weekday', 'is_weekend', 'mean_gap_seconds', 'max_gap_seconds', 'hours_to_midnight')),
ct0 AS (SELECT *, CAST(row_number() OVER (PARTITION BY project_id, date ORDER BY round(error, 9) DESC, feature COLLATE "C") AS INTEGER) AS rank FROM vis),
ct1 AS (SELECT *, sum(error) OVER (PARTITION BY project_id, date) AS s FROM ct0 WHERE rank <= 5),
ct AS (SELECT project_id, date, rank, feature, error, error * 100.0 / s AS pct FROM ct1 WHERE s > 0)
SELECT * FROM ct
