-- Drop-off of the ordered funnel (window_funnel rows) per step.
WITH f AS (
WITH ev AS (
  SELECT DISTINCT project_id, user_id, event_id, event_name, timestamp
  FROM event_log
  WHERE CAST(timezone('UTC', timestamp) AS DATE) BETWEEN DATE '2024-05-31' AND DATE '2024-06-30'
),
projects AS (SELECT DISTINCT project_id FROM ev),
s AS (
  SELECT project_id, user_id, epoch_us(timestamp) // 1000000 AS t,
         CASE event_name WHEN '$pageview' THEN 1 WHEN 'signup' THEN 2 ELSE 3 END AS step
  FROM ev WHERE event_name IN ('$pageview', 'signup', 'purchase')
),
starts AS (
  SELECT a.project_id, a.user_id, a.t AS t1,
    (SELECT min(b.t) FROM s b
      WHERE b.project_id = a.project_id AND b.user_id = a.user_id AND b.step = 2
        AND b.t BETWEEN a.t AND a.t + 86400) AS t2
  FROM s a WHERE a.step = 1
),
levels AS (
  SELECT project_id, user_id,
    max(CASE WHEN t2 IS NULL THEN 1
             WHEN EXISTS (SELECT 1 FROM s c
                          WHERE c.project_id = st.project_id AND c.user_id = st.user_id
                            AND c.step = 3 AND c.t BETWEEN st.t2 AND st.t1 + 86400) THEN 3
             ELSE 2 END) AS level
  FROM starts st GROUP BY project_id, user_id
),
steps(step_order, step_name) AS (VALUES (0, '$pageview'), (1, 'signup'), (2, 'purchase')),
counted AS (
  SELECT p.project_id, st.step_order, st.step_name,
    (SELECT count(*) FROM levels l WHERE l.project_id = p.project_id AND l.level >= st.step_order + 1) AS cnt,
    (SELECT count(*) FROM levels l WHERE l.project_id = p.project_id AND l.level = st.step_order + 1) AS stopped
  FROM projects p CROSS JOIN steps st
)
SELECT c.project_id, CAST(c.step_order AS INTEGER) AS step_order, c.step_name,
       CAST(c.cnt AS BIGINT) AS count, CAST(c.stopped AS BIGINT) AS stopped_here,
       CASE WHEN c.step_order = 0 THEN 100.0
            WHEN f.cnt = 0 THEN 0.0
            ELSE round(100.0 * c.cnt / f.cnt, 2) END AS conversion_rate
FROM counted c JOIN counted f ON f.project_id = c.project_id AND f.step_order = 0
),
g AS (SELECT *, first_value(count) OVER (PARTITION BY project_id ORDER BY step_order) AS first,
        lag(count) OVER (PARTITION BY project_id ORDER BY step_order) AS prev,
        count(*) OVER (PARTITION BY project_id) AS n,
        max(step_order) OVER (PARTITION BY project_id) AS last_order FROM f),
h AS (SELECT *, CASE WHEN first <> 0 THEN 100.0 * count / first END AS pct_of_first,
        CASE WHEN prev IS NOT NULL AND prev <> 0 THEN 100.0 * (prev - count) / prev END AS drop_pct FROM g),
i AS (SELECT *, max(CASE WHEN drop_pct > 0 THEN drop_pct END) OVER (PARTITION BY project_id) AS best,
        max(CASE WHEN step_order = last_order THEN count END) OVER (PARTITION BY project_id) AS last_c,
        max(CASE WHEN step_order = last_order - 1 THEN count END) OVER (PARTITION BY project_id) AS second_last FROM h),
j AS (SELECT *, min(CASE WHEN drop_pct > 0 AND drop_pct = best THEN step_order END) OVER (PARTITION BY project_id) AS best_step FROM i)
SELECT project_id, step_order, step_name, count, pct_of_first, drop_pct,
  CASE WHEN drop_pct IS NULL THEN NULL WHEN drop_pct < 15 THEN 'low' WHEN drop_pct <= 35 THEN 'medium' ELSE 'high' END AS drop_level,
  coalesce(step_order = best_step, false) AS is_biggest_drop,
  coalesce(n >= 2 AND second_last > 0 AND last_c / second_last >= 0.99, false) AS last_step_full
FROM j
