-- Recently active projects without session ids or without mappings.
WITH rec AS (SELECT project_id, properties FROM event_log WHERE CAST(timezone('UTC', timestamp) AS DATE) >= DATE '2024-05-31'),
k AS (SELECT project_id, bool_or(json_valid(properties) AND json_type(properties) = 'OBJECT' AND json_type(properties, '$."$session_id"') IS NOT NULL) AS has FROM rec GROUP BY project_id),
ins AS (SELECT project_id, 'no_sessions' AS code, 'info' AS severity FROM k WHERE NOT has
  UNION ALL SELECT project_id, 'no_mappings', 'info' FROM k WHERE project_id NOT IN (SELECT project_id FROM event_mappings))
SELECT * FROM ins
