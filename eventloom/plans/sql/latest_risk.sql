-- Top 500 users of each project's newest churn snapshot.
WITH l AS (SELECT project_id, max(snapshot_date) AS d FROM risk_snapshots GROUP BY 1),
u AS (SELECT s.* FROM risk_snapshots s JOIN l ON l.project_id = s.project_id AND s.snapshot_date = l.d
  QUALIFY row_number() OVER (PARTITION BY s.project_id, s.user_id ORDER BY s.computed_at DESC) = 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY project_id ORDER BY round(churn_probability, 4) DESC, user_id COLLATE "C") AS INTEGER) AS rank FROM u)
SELECT project_id, rank, user_id, snapshot_date, churn_probability, risk_level, computed_at FROM r WHERE rank <= 500
