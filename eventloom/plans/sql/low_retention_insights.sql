-- Projects whose newest day-1 retention averages under 10%.
WITH ret AS (
WITH ud AS (SELECT DISTINCT project_id, user_id, CAST(timezone('UTC', timestamp) AS DATE) AS date FROM event_log),
c AS (SELECT u.*, p.period, u.date + p.period AS target FROM ud u, (VALUES (1), (7), (30)) p(period)
      WHERE u.date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30')
SELECT c.project_id, c.date AS cohort_date, CAST(c.period AS INTEGER) AS period,
  CAST(count(l.user_id) FILTER (WHERE c.target <= DATE '2024-06-30') AS BIGINT) AS retained_users,
  CAST(count(*) AS BIGINT) AS total_users,
  round(count(l.user_id) FILTER (WHERE c.target <= DATE '2024-06-30') / count(*), 4) AS rate
FROM c LEFT JOIN ud l ON l.project_id = c.project_id AND l.user_id = c.user_id AND l.date = c.target
GROUP BY ALL
),
lr0 AS (SELECT * FROM ret QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY cohort_date DESC, period) <= 5),
lr1 AS (SELECT project_id, avg(rate) FILTER (WHERE period = 1) AS a FROM lr0 GROUP BY project_id),
lr AS (SELECT project_id, 'warning' AS severity, round(100 * a, 1) AS retention_pct FROM lr1
  WHERE a < 0.1 AND project_id IN (SELECT project_id FROM event_log WHERE CAST(timezone('UTC', timestamp) AS DATE) >= DATE '2024-05-31'))
SELECT * FROM lr
