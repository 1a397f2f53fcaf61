-- Validation, key resolution and envelopes of track requests; event ids shown as x.
WITH r AS (SELECT *, CASE WHEN properties IS NOT NULL AND json_valid(properties) THEN properties END AS pj FROM track_requests),
p AS (SELECT *, CASE WHEN pj IS NOT NULL THEN json_type(pj) END AS pt,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$."$revenue"') END AS rt,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$."$revenue_type"') END AS tt,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_extract_string(pj, '$."$revenue_type"') END AS tv,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$."$billing_period"') END AS bt,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_extract_string(pj, '$."$billing_period"') END AS bv
  FROM r),
q AS (SELECT *, CASE WHEN rt IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'HUGEINT') THEN CAST(json_extract(pj, '$."$revenue"') AS DOUBLE)
                     WHEN rt = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(pj, '$."$revenue"')) AS DOUBLE) END AS rnum FROM p),
v AS (SELECT q.*, k.project_id AS proj,
  CASE WHEN api_key IS NULL OR api_key = '' THEN 'missing_key'
       WHEN event IS NULL OR event = '' THEN 'missing_event'
       WHEN length(event) > 255 THEN 'event_too_long'
       WHEN user_id IS NOT NULL AND length(user_id) > 255 THEN 'user_id_too_long'
       WHEN properties IS NOT NULL AND pj IS NULL THEN 'bad_properties'
       WHEN rt IS NOT NULL AND rt <> 'NULL' AND rnum IS NULL THEN 'bad_revenue'
       WHEN tt IS NOT NULL AND tt <> 'NULL' AND NOT (tt = 'VARCHAR' AND tv IN ('one_time', 'subscription', 'upgrade', 'refund')) THEN 'bad_revenue_type'
       WHEN bt IS NOT NULL AND bt <> 'NULL' AND NOT (tt = 'VARCHAR' AND tv = 'subscription' AND bt = 'VARCHAR' AND bv IN ('monthly', 'yearly')) THEN 'bad_billing_period'
       WHEN k.project_id IS NULL THEN 'invalid_key' END AS reject_reason
  FROM q LEFT JOIN api_keys k ON k.key = q.api_key AND k.is_active)
SELECT request_id, reject_reason,
  CASE WHEN reject_reason IS NULL THEN 'x' END AS event_id,
  CASE WHEN reject_reason IS NULL THEN proj END AS project_id,
  CASE WHEN reject_reason IS NULL THEN coalesce(user_id, '') END AS user_id,
  CASE WHEN reject_reason IS NULL THEN event END AS event_name,
  CASE WHEN reject_reason IS NULL THEN
    CASE WHEN pj IS NULL THEN '{}'
         WHEN rt = 'VARCHAR' THEN CAST(json_merge_patch(pj, json_object('$revenue', rnum)) AS VARCHAR)
         ELSE pj END END AS properties,
  CASE WHEN reject_reason IS NULL THEN coalesce(CASE WHEN regexp_full_match(trim("timestamp"), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim("timestamp") AS TIMESTAMPTZ) END, received_at) END AS timestamp,
  CASE WHEN reject_reason IS NULL THEN remote_addr END AS ip_address,
  CASE WHEN reject_reason IS NULL THEN coalesce(user_agent, '') END AS user_agent
FROM v
