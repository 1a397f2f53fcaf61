-- Revenue days stamped with the latest churn snapshot's mean risk and high-risk count.
WITH latest AS (SELECT project_id, max(snapshot_date) AS d FROM risk_snapshots GROUP BY 1),
u AS (SELECT s.* FROM risk_snapshots s JOIN latest l ON l.project_id = s.project_id AND s.snapshot_date = l.d
      QUALIFY row_number() OVER (PARTITION BY s.project_id, s.user_id ORDER BY s.computed_at DESC) = 1),
k AS (SELECT project_id, round(avg(churn_probability), 4) AS a, count(*) FILTER (WHERE risk_level = 'high') AS h FROM u GROUP BY 1)
SELECT r.project_id, r.date, r.total_revenue, r.mrr, r.dau, r.session_count, r.transaction_count, r.subscription_count,
  r.refund_count, coalesce(k.a, r.avg_churn_risk) AS avg_churn_risk, CAST(coalesce(k.h, r.high_risk_user_count) AS BIGINT) AS high_risk_user_count
FROM revenue_days r LEFT JOIN k USING (project_id)
