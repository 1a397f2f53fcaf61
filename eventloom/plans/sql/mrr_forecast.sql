-- Flat MRR forecast per project.
WITH mg AS (SELECT project_id, count(*) AS n,
    avg(x) FILTER (WHERE rn <= 14) AS recent, avg(x) FILTER (WHERE rn > 14 AND rn <= 28) AS earlier,
    max(x) FILTER (WHERE rn = 1) AS last, sum(x) FILTER (WHERE rn <= 30) AS base30
  FROM (SELECT project_id, CAST(mrr AS DOUBLE) AS x, row_number() OVER (PARTITION BY project_id ORDER BY date DESC) AS rn FROM revenue_days)
  GROUP BY project_id),
mgg AS (SELECT *, CASE WHEN n >= 28 AND earlier > 0 THEN greatest(-0.02, least(0.03, recent / earlier - 1)) ELSE 0.0 END AS growth FROM mg),
mf AS (SELECT project_id, growth, round(greatest(0.0, last * (1 + growth)), 2) AS predicted_mrr FROM mgg)
SELECT * FROM mf
