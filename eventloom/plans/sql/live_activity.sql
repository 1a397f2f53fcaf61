-- Users and events in [12:00 - 5 min, 12:00] on 2024-06-30, per project.
WITH ev AS (SELECT DISTINCT event_id, project_id, user_id, timestamp FROM event_log),
w AS (SELECT * FROM ev WHERE timestamp BETWEEN TIMESTAMPTZ '2024-06-30 11:55:00+00' AND TIMESTAMPTZ '2024-06-30 12:00:00+00')
SELECT p.project_id, CAST(count(DISTINCT w.user_id) AS BIGINT) AS online_users, CAST(count(w.event_id) AS BIGINT) AS events
FROM (SELECT DISTINCT project_id FROM event_log) p LEFT JOIN w ON w.project_id = p.project_id
GROUP BY p.project_id
