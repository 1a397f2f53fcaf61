WITH ev AS (
  SELECT project_id, user_id, CAST(timezone('UTC', timestamp) AS DATE) AS date, any_value(properties) AS properties,
    CAST(timezone('UTC', min(created_at)) AS DATE) AS known_on
  FROM event_log GROUP BY project_id, user_id, timestamp, event_id
),
paid AS (
  SELECT *, CASE WHEN json_valid(properties) AND json_type(properties, '$."$revenue"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND json_extract_string(properties, '$."$revenue_type"') IN ('one_time', 'subscription', 'upgrade', 'refund')
    THEN CAST(json_extract_string(properties, '$."$revenue"') AS DECIMAL(20,6))
      * CASE WHEN json_extract_string(properties, '$."$revenue_type"') = 'refund' THEN -1 ELSE 1 END END AS revenue
  FROM ev
),
days AS (SELECT DISTINCT project_id, date, known_on FROM ev)
SELECT d.project_id, d.date, d.known_on, count(*) FILTER (p.known_on = d.known_on) AS new_events, count(*) AS events,
  count(DISTINCT p.user_id) AS active_users, coalesce(round(sum(p.revenue), 2), 0) AS revenue,
  d.known_on = max(d.known_on) OVER (PARTITION BY d.project_id, d.date) AS is_latest
FROM days d JOIN paid p ON p.project_id = d.project_id AND p.date = d.date AND p.known_on <= d.known_on
GROUP BY d.project_id, d.date, d.known_on
