-- Risk tiers and confidence of scored users.
WITH tiers AS (SELECT project_id, user_id, model, probability,
    CASE WHEN probability >= 0.7 THEN 'high' WHEN probability >= 0.3 THEN 'medium' ELSE 'low' END AS risk_level,
    greatest(probability, 1 - probability) AS certainty,
    CASE WHEN greatest(probability, 1 - probability) >= 0.85 THEN 'high' WHEN greatest(probability, 1 - probability) >= 0.65 THEN 'medium' ELSE 'low' END AS confidence
  FROM scored_users)
SELECT * FROM tiers
