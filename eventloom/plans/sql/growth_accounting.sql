WITH seen AS (
  SELECT DISTINCT project_id, user_id, CAST(date_trunc('week', CAST(timezone('UTC', timestamp) AS DATE)) AS DATE) AS week_start
  FROM event_log WHERE CAST(timezone('UTC', timestamp) AS DATE) <= DATE '2024-06-30'
),
firsts AS (SELECT project_id, user_id, min(week_start) AS first_week FROM seen GROUP BY ALL),
weeks AS (
  SELECT project_id, CAST(unnest(generate_series(min(week_start), DATE '2024-06-24', INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM seen GROUP BY project_id
),
states AS (
  SELECT w.project_id, w.week_start, f.first_week, now.user_id IS NOT NULL AS here, ago.user_id IS NOT NULL AS before
  FROM weeks w JOIN firsts f USING (project_id)
  LEFT JOIN seen now ON now.project_id = w.project_id AND now.user_id = f.user_id AND now.week_start = w.week_start
  LEFT JOIN seen ago ON ago.project_id = w.project_id AND ago.user_id = f.user_id AND ago.week_start = w.week_start - INTERVAL 7 DAY
)
SELECT project_id, week_start, count(*) FILTER (here) AS active_users,
  count(*) FILTER (here AND first_week = week_start) AS new_users,
  count(*) FILTER (here AND before) AS retained_users,
  count(*) FILTER (here AND NOT before AND first_week < week_start) AS returning_users,
  count(*) FILTER (before AND NOT here) AS lost_users
FROM states GROUP BY project_id, week_start
