WITH scores AS (
  SELECT DISTINCT ON (project_id, snapshot_date, user_id) project_id, snapshot_date, user_id, churn_probability AS p, risk_level
  FROM risk_snapshots ORDER BY project_id, snapshot_date, user_id, computed_at DESC, churn_probability DESC, risk_level
),
outcomes AS (
  SELECT *, CASE WHEN EXISTS (
      SELECT 1 FROM event_log e WHERE e.project_id = s.project_id AND e.user_id = s.user_id
        AND CAST(timezone('UTC', e.timestamp) AS DATE) BETWEEN s.snapshot_date + 1 AND s.snapshot_date + 30) THEN 0 ELSE 1 END AS churned
  FROM scores s
)
SELECT project_id, snapshot_date, risk_level, count(*) AS users, avg(p) AS avg_probability,
  CASE WHEN snapshot_date + 30 <= DATE '2024-06-30' THEN CAST(sum(churned) AS BIGINT) END AS churned_users,
  CASE WHEN snapshot_date + 30 <= DATE '2024-06-30' THEN avg(churned) END AS churn_rate,
  CASE WHEN snapshot_date + 30 <= DATE '2024-06-30' THEN avg((p - churned) * (p - churned)) END AS brier
FROM outcomes GROUP BY project_id, snapshot_date, risk_level
