-- Revenue rollup with 2024-06-29 and 2024-06-30 recomputed from events and upserted.
WITH ev0 AS (
  SELECT DISTINCT event_id, project_id, user_id, event_name, properties, ip_address, user_agent, timestamp
  FROM event_log
),
ev1 AS (
  SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS date,
         CASE WHEN json_valid(properties) AND json_type(properties) = 'OBJECT' THEN properties END AS obj
  FROM ev0
),
ev AS (
  SELECT *,
    CASE WHEN json_type(obj, '$."$session_id"') = 'VARCHAR' THEN json_extract_string(obj, '$."$session_id"') ELSE '' END AS session_id,
    CASE WHEN json_type(obj, '$."$language"') = 'VARCHAR' THEN json_extract_string(obj, '$."$language"') ELSE '' END AS language,
    CASE WHEN json_type(obj, '$.url') = 'VARCHAR' THEN json_extract_string(obj, '$.url') ELSE '' END AS url,
    CASE WHEN json_type(obj, '$.device') = 'VARCHAR' THEN json_extract_string(obj, '$.device') ELSE '' END AS device,
    CASE WHEN json_type(obj, '$.browser') = 'VARCHAR' THEN json_extract_string(obj, '$.browser') ELSE '' END AS browser,
    CASE WHEN json_type(obj, '$."$revenue"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'HUGEINT') THEN CAST(json_extract(obj, '$."$revenue"') AS DOUBLE) END AS revenue,
    CASE WHEN json_type(obj, '$."$revenue_type"') = 'VARCHAR' THEN json_extract_string(obj, '$."$revenue_type"') ELSE '' END AS revenue_type,
    CASE WHEN json_type(obj, '$."$billing_period"') = 'VARCHAR' THEN json_extract_string(obj, '$."$billing_period"') ELSE '' END AS billing_period
  FROM ev1
)
, amt AS (SELECT *, CASE WHEN json_type(obj, '$."$revenue"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'HUGEINT')
                       THEN CAST(json_extract(obj, '$."$revenue"') AS DECIMAL(20,6)) ELSE 0 END AS amount,
            regexp_matches(event_name, 'purchase|order|checkout_complete|subscribe|upgrade|paid|refund') AS is_tx
          FROM ev WHERE date BETWEEN DATE '2024-06-29' AND DATE '2024-06-30'),
fresh AS (SELECT project_id, date,
    CAST(round(coalesce(sum(CASE WHEN is_tx THEN (CASE WHEN revenue_type = 'refund' THEN -amount ELSE amount END) END), 0), 2) AS DECIMAL(14,2)) AS total_revenue,
    CAST(round(coalesce(sum(amount) FILTER (WHERE revenue_type = 'subscription'), 0), 2) AS DECIMAL(14,2)) AS mrr,
    CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
    CAST(count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS BIGINT) AS session_count,
    CAST(count(*) FILTER (WHERE is_tx) AS BIGINT) AS transaction_count,
    CAST(count(*) FILTER (WHERE revenue_type = 'subscription') AS BIGINT) AS subscription_count,
    CAST(count(*) FILTER (WHERE revenue_type = 'refund') AS BIGINT) AS refund_count,
    0.0 AS avg_churn_risk, CAST(0 AS BIGINT) AS high_risk_user_count
  FROM amt GROUP BY ALL)
SELECT * FROM revenue_days r WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.project_id = r.project_id AND f.date = r.date)
UNION ALL SELECT * FROM fresh
