-- Calendar, lag and rolling features per revenue row.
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
  p28 AS (PARTITION BY project_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT * FROM f
