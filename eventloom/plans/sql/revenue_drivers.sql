-- Relative importance of nine revenue drivers per project.
WITH f AS (SELECT project_id, date,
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
SELECT * FROM dr
