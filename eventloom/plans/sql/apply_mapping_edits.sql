-- Stored taxonomy with the last valid user edit per name applied.
WITH e AS (SELECT * FROM mapping_edits WHERE category IS NOT NULL AND category <> ''
           QUALIFY row_number() OVER (PARTITION BY project_id, event_name ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT m.project_id, m.event_name,
  CASE WHEN e.edit_id IS NOT NULL THEN e.category ELSE m.category END AS category,
  CASE WHEN e.edit_id IS NOT NULL THEN coalesce(e.used_in_funnel, e.category IN ('discovery', 'engagement', 'purchase_intent', 'conversion'))
       ELSE m.used_in_funnel END AS used_in_funnel,
  CASE WHEN e.edit_id IS NOT NULL THEN false ELSE m.is_auto_detected END AS is_auto_detected,
  e.edit_id IS NOT NULL AS edited
FROM event_mappings m LEFT JOIN e ON e.project_id = m.project_id AND e.event_name = m.event_name
