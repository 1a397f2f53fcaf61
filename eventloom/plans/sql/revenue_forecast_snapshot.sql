-- Stored forecast rows of snapshot 2024-06-30 (seasonal model).
WITH r AS (SELECT project_id, date, CAST(total_revenue AS DOUBLE) AS rev, isodow(date) - 1 AS wd,
    row_number() OVER (PARTITION BY project_id ORDER BY date DESC) AS rn, count(*) OVER (PARTITION BY project_id) AS n
  FROM revenue_days),
r2 AS (SELECT *, least(28, n) AS m FROM r WHERE n >= 14),
st AS (SELECT project_id, max(rev) FILTER (WHERE rn = 1) AS L, max(wd) FILTER (WHERE rn = 1) AS v,
    max(date) FILTER (WHERE rn = 1) AS last_date, avg(rev) FILTER (WHERE rn <= 7) AS A,
    avg(rev) FILTER (WHERE rn <= 30) AS mean30, avg(rev) FILTER (WHERE rn <= m) AS wall,
    regr_slope(rev, -CAST(rn AS DOUBLE)) FILTER (WHERE rn <= 14) AS raw_slope
  FROM r2 GROUP BY project_id),
wdm AS (SELECT project_id, wd, avg(rev) AS w FROM r2 WHERE rn <= m GROUP BY ALL),
wf AS (SELECT st.project_id, d.d, coalesce(wdm.w, st.wall) AS w
  FROM st CROSS JOIN range(7) d(d) LEFT JOIN wdm ON wdm.project_id = st.project_id AND wdm.wd = d.d),
anchor AS (SELECT wf.project_id, wf.w AS wv FROM wf JOIN st ON st.project_id = wf.project_id AND wf.d = st.v),
s AS (SELECT wf.project_id, wf.d, CASE WHEN a.wv > 0 THEN wf.w * st.L / a.wv ELSE wf.w END AS s
  FROM wf JOIN anchor a USING (project_id) JOIN st USING (project_id)),
vol AS (SELECT r2.project_id, stddev_pop(r2.rev - s.s) AS vol FROM r2 JOIN s ON s.project_id = r2.project_id AND s.d = r2.wd
  WHERE r2.rn <= r2.m GROUP BY 1),
steps AS (SELECT st.project_id, st.L, st.A, vol.vol, CAST(i.i AS DOUBLE) AS i, st.last_date + CAST(i.i + 1 AS INTEGER) AS forecast_date,
    greatest(-0.05 * abs(st.mean30), least(0.05 * abs(st.mean30), coalesce(st.raw_slope, 0))) AS slope
  FROM st JOIN vol USING (project_id), range(30) i(i)),
pr AS (SELECT steps.*, s.s AS sd, least(1.0, steps.i / 7) AS b FROM steps JOIN s ON s.project_id = steps.project_id AND s.d = isodow(steps.forecast_date) - 1),
pw AS (SELECT project_id, forecast_date, i,
    greatest(0.0, sd * (1 - 0.3 * b) + 0.3 * b * (L * (1 - b) + A * b) + slope * exp(-i / (0.4 * 30))) AS p,
    vol * (0.5 + 0.5 * sqrt(i + 1)) AS w FROM pr),
sf AS (SELECT project_id, forecast_date, round(p, 2) AS predicted_revenue, round(greatest(0.0, p - 0.8 * w), 2) AS lower_bound,
    round(p + 1.2 * w * (1 + i / 30), 2) AS upper_bound FROM pw),
mg AS (SELECT project_id, count(*) AS n,
    avg(x) FILTER (WHERE rn <= 14) AS recent, avg(x) FILTER (WHERE rn > 14 AND rn <= 28) AS earlier,
    max(x) FILTER (WHERE rn = 1) AS last, sum(x) FILTER (WHERE rn <= 30) AS base30
  FROM (SELECT project_id, CAST(mrr AS DOUBLE) AS x, row_number() OVER (PARTITION BY project_id ORDER BY date DESC) AS rn FROM revenue_days)
  GROUP BY project_id),
mgg AS (SELECT *, CASE WHEN n >= 28 AND earlier > 0 THEN greatest(-0.02, least(0.03, recent / earlier - 1)) ELSE 0.0 END AS growth FROM mg),
mf AS (SELECT project_id, growth, round(greatest(0.0, last * (1 + growth)), 2) AS predicted_mrr FROM mgg),
f AS (SELECT project_id, date,
  CAST(row_number() OVER w - 1 AS INTEGER) AS time_idx, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
  CAST(day(date) AS INTEGER) AS day_of_month, CAST(month(date) AS INTEGER) AS month,
  CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend, CAST(total_revenue AS DOUBLE) AS total_revenue,
  coalesce(lag(CAST(total_revenue AS DOUBLE), 1) OVER w, 0) AS revenue_lag1,
  coalesce(lag(CAST(total_revenue AS DOUBLE), 7) OVER w, 0) AS revenue_lag7,
  coalesce(lag(CAST(total_revenue AS DOUBLE), 14) OVER w, 0) AS revenue_lag14,
  coalesce(lag(CAST(total_revenue AS DOUBLE), 28) OVER w, 0) AS revenue_lag28,
  coalesce(avg(CAST(total_revenue AS DOUBLE)) OVER p7, 0) AS rolling_mean_7,
  coalesce(stddev_samp(CAST(total_revenue AS DOUBLE)) OVER p7, 0) AS rolling_std_7,
  coalesce(avg(CAST(total_revenue AS DOUBLE)) OVER p28, 0) AS rolling_mean_28,
  coalesce(stddev_samp(CAST(total_revenue AS DOUBLE)) OVER p28, 0) AS rolling_std_28,
  coalesce(lag(CASE WHEN dau <> 0 THEN session_count / dau END, 1) OVER w, 0) AS sessions_per_user_lag1,
  coalesce(lag(CAST(transaction_count AS DOUBLE), 1) OVER w, 0) AS transactions_lag1,
  coalesce(avg(CAST(transaction_count AS DOUBLE)) OVER p7, 0) AS transactions_mean_7
FROM revenue_days
WINDOW w AS (PARTITION BY project_id ORDER BY date),
  p7 AS (PARTITION BY project_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
  p28 AS (PARTITION BY project_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
codes AS (SELECT project_id, day_of_week, dense_rank() OVER (PARTITION BY project_id ORDER BY day_of_week) - 1 AS code FROM (SELECT DISTINCT project_id, day_of_week FROM f)),
j AS (SELECT f.*, codes.code, d.dau, d.session_count, d.transaction_count, d.subscription_count FROM f JOIN codes USING (project_id, day_of_week)
  JOIN revenue_days d USING (project_id, date)),
long AS (SELECT project_id, total_revenue AS y, unnest([
    {'feature': 'day_of_week', 'x': CAST(code AS DOUBLE)}, {'feature': 'is_weekend', 'x': CAST(is_weekend AS DOUBLE)},
    {'feature': 'dau', 'x': CAST(dau AS DOUBLE)}, {'feature': 'session_count', 'x': CAST(session_count AS DOUBLE)},
    {'feature': 'transaction_count', 'x': CAST(transaction_count AS DOUBLE)}, {'feature': 'subscription_count', 'x': CAST(subscription_count AS DOUBLE)},
    {'feature': 'revenue_lag1', 'x': revenue_lag1}, {'feature': 'revenue_lag7', 'x': revenue_lag7},
    {'feature': 'rolling_mean_7', 'x': rolling_mean_7}]) AS fx FROM j),
dst AS (SELECT project_id, fx.feature AS feature, count(*) AS n, covar_pop(fx.x, y) AS cov, stddev_pop(fx.x) AS sx, stddev_pop(y) AS sy FROM long GROUP BY ALL),
sc AS (SELECT project_id, feature, round(abs(greatest(-1.0, least(1.0, cov / (sx * sy)))), 4) AS score FROM dst WHERE n >= 3 AND sx > 0 AND sy > 0),
sc2 AS (SELECT *, sum(score) OVER (PARTITION BY project_id) AS total FROM sc),
dr AS (SELECT project_id, feature, round(score / total, 4) AS importance FROM sc2 WHERE total > 0
  UNION ALL
  SELECT DISTINCT project_id, 'seasonal_pattern', 1.0 FROM revenue_days WHERE project_id NOT IN (SELECT project_id FROM sc2 WHERE total > 0))
, fm AS (SELECT project_id, map_from_entries(list(struct_pack(k := feature, v := importance))) AS feature_importance FROM dr GROUP BY 1)
SELECT sf.project_id, DATE '2024-06-30' AS snapshot_date, sf.forecast_date, sf.predicted_revenue, sf.lower_bound, sf.upper_bound,
  mf.predicted_mrr, CAST(NULL AS DOUBLE) AS actual_revenue, fm.feature_importance, 'seasonal' AS model_version
FROM sf LEFT JOIN mf USING (project_id) LEFT JOIN fm USING (project_id)
