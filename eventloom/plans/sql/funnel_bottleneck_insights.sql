-- Step losses and overall conversion on each funnel's latest stored date.
WITH lat AS (SELECT funnel_id, max(date) AS d FROM funnel_runs GROUP BY funnel_id),
day AS (SELECT r.project_id, r.funnel_id, r.step_order, max(r.count) AS c FROM funnel_runs r JOIN lat ON lat.funnel_id = r.funnel_id AND r.date = lat.d GROUP BY ALL),
g AS (SELECT *, lag(c) OVER (PARTITION BY funnel_id ORDER BY step_order) AS prev,
        max(CASE WHEN step_order = 0 THEN c END) OVER (PARTITION BY funnel_id) AS first,
        count(*) OVER (PARTITION BY funnel_id) AS n,
        arg_max(c, step_order) OVER (PARTITION BY funnel_id) AS last FROM day),
ok AS (SELECT * FROM g WHERE n >= 2 AND first > 0),
fb AS (
  SELECT project_id, funnel_id, CAST(step_order AS INTEGER) AS step_order, 'step_drop' AS code,
    CASE WHEN 100.0 * (prev - c) / first > 30 THEN 'warning' ELSE 'info' END AS severity, round(100.0 * (prev - c) / first, 1) AS value
  FROM ok WHERE prev IS NOT NULL AND 100.0 * (prev - c) / first > 20
  UNION ALL
  SELECT project_id, funnel_id, NULL, 'overall_low', 'critical', round(100.0 * last / first, 1) FROM ok WHERE step_order = 0 AND 100.0 * last / first < 10
  UNION ALL
  SELECT project_id, funnel_id, NULL, 'overall_strong', 'info', round(100.0 * last / first, 1) FROM ok WHERE step_order = 0 AND 100.0 * last / first > 50)
SELECT * FROM fb
