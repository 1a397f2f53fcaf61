-- Seasonal forecast scaled down to the growth allowance.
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
rg AS (SELECT project_id, count(*) AS n,
    avg(x) FILTER (WHERE rn <= 14) AS recent, avg(x) FILTER (WHERE rn > 14 AND rn <= 28) AS earlier,
    max(x) FILTER (WHERE rn = 1) AS last, sum(x) FILTER (WHERE rn <= 30) AS base30
  FROM (SELECT project_id, CAST(total_revenue AS DOUBLE) AS x, row_number() OVER (PARTITION BY project_id ORDER BY date DESC) AS rn FROM revenue_days)
  GROUP BY project_id),
rgg AS (SELECT *, CASE WHEN n >= 28 AND earlier > 0 THEN greatest(-0.03, least(0.06, recent / earlier - 1)) ELSE 0.0 END AS growth FROM rg),
tot AS (SELECT project_id, sum(predicted_revenue) AS t FROM sf GROUP BY 1),
cf AS (SELECT sf.project_id, sf.forecast_date, rgg.base30 AS base, rgg.base30 * (1 + 0.35 * rgg.growth) * 30 / 30 AS allowed, tot.t
  FROM sf JOIN tot USING (project_id) LEFT JOIN rgg USING (project_id))
SELECT sf.project_id, sf.forecast_date,
  sf.predicted_revenue * CASE WHEN cf.base > 0 AND cf.t > cf.allowed THEN cf.allowed / cf.t ELSE 1.0 END AS predicted_revenue,
  sf.lower_bound * CASE WHEN cf.base > 0 AND cf.t > cf.allowed THEN cf.allowed / cf.t ELSE 1.0 END AS lower_bound,
  sf.upper_bound * CASE WHEN cf.base > 0 AND cf.t > cf.allowed THEN cf.allowed / cf.t ELSE 1.0 END AS upper_bound,
  coalesce(cf.base > 0 AND cf.t > cf.allowed, false) AS capped
FROM sf JOIN cf USING (project_id, forecast_date)
