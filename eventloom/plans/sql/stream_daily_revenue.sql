-- Daily revenue from revenue events of the topic, with the day's users.
WITH m AS (SELECT * FROM topic_messages WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
d AS (SELECT coalesce(json_extract_string(value, '$.event_id'), '') AS event_id,
    coalesce(TRY_CAST(json_extract(value, '$.project_id') AS BIGINT), 0) AS project_id,
    coalesce(json_extract_string(value, '$.user_id'), '') AS user_id,
    coalesce(json_extract_string(value, '$.event_name'), '') AS event_name,
    CASE WHEN json_type(value, '$.properties') = 'VARCHAR' THEN json_extract_string(value, '$.properties')
         WHEN json_type(value, '$.properties') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(value, '$.properties') AS VARCHAR)
         ELSE '{}' END AS properties,
    coalesce(json_extract_string(value, '$.ip_address'), '') AS ip_address,
    coalesce(json_extract_string(value, '$.user_agent'), '') AS user_agent,
    coalesce(CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.timestamp')), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(value, '$.timestamp')) AS TIMESTAMPTZ) END, "timestamp") AS ts,
    "timestamp" AS published_at
  FROM m),
e AS (SELECT event_id, project_id, user_id, ts AS timestamp, arg_min(event_name, published_at) AS event_name,
    arg_min(properties, published_at) AS properties, arg_min(ip_address, published_at) AS ip_address,
    arg_min(user_agent, published_at) AS user_agent, min(published_at) AS created_at
  FROM d GROUP BY event_id, project_id, user_id, ts),
x AS (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS date,
    CASE WHEN json_valid(properties) AND json_type(properties) = 'OBJECT' THEN properties END AS pj FROM e WHERE project_id <> 0),
y AS (SELECT *, CASE WHEN json_type(pj, '$."$revenue"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'HUGEINT') THEN CAST(json_extract(pj, '$."$revenue"') AS DECIMAL(20,6))
                     WHEN json_type(pj, '$."$revenue"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(pj, '$."$revenue"')) AS DECIMAL(20,6)) END AS amount,
    CASE WHEN json_type(pj, '$."$revenue_type"') = 'VARCHAR' THEN json_extract_string(pj, '$."$revenue_type"') END AS rtype FROM x),
rv AS (SELECT project_id, date,
    CAST(round(sum(CASE WHEN rtype = 'refund' THEN -amount ELSE amount END), 2) AS DECIMAL(14,2)) AS total_revenue,
    CAST(round(coalesce(sum(amount) FILTER (WHERE rtype = 'subscription'), 0), 2) AS DECIMAL(14,2)) AS mrr,
    CAST(count(*) AS BIGINT) AS transaction_count, CAST(count(*) FILTER (WHERE rtype = 'subscription') AS BIGINT) AS subscription_count,
    CAST(count(*) FILTER (WHERE rtype = 'refund') AS BIGINT) AS refund_count
  FROM y WHERE amount IS NOT NULL AND rtype IN ('one_time', 'subscription', 'upgrade', 'refund') GROUP BY ALL),
du AS (SELECT project_id, date, CAST(count(DISTINCT user_id) AS BIGINT) AS dau FROM x GROUP BY ALL)
SELECT rv.*, du.dau FROM rv JOIN du USING (project_id, date)
