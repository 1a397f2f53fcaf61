-- Churn headline per project and model.
WITH tiers AS (SELECT project_id, user_id, model, probability,
    CASE WHEN probability >= 0.7 THEN 'high' WHEN probability >= 0.3 THEN 'medium' ELSE 'low' END AS risk_level,
    greatest(probability, 1 - probability) AS certainty,
    CASE WHEN greatest(probability, 1 - probability) >= 0.85 THEN 'high' WHEN greatest(probability, 1 - probability) >= 0.65 THEN 'medium' ELSE 'low' END AS confidence
  FROM scored_users),
ov AS (SELECT project_id, model, CAST(count(*) AS BIGINT) AS users, CAST(count(*) FILTER (WHERE risk_level = 'high') AS BIGINT) AS high,
    CAST(count(*) FILTER (WHERE risk_level = 'medium') AS BIGINT) AS medium, CAST(count(*) FILTER (WHERE risk_level = 'low') AS BIGINT) AS low,
    round(avg(probability), 4) AS avg_probability, round(100.0 * count(*) FILTER (WHERE risk_level = 'high') / count(*), 1) AS high_risk_pct
  FROM tiers GROUP BY ALL)
SELECT * FROM ov
